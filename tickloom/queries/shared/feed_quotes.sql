-- The usable quotes of the raw feed, in the form of the price table.
SELECT seq, pos, symbol, ask_price AS sellprice, bid_price AS buyprice,
       date_trunc('millisecond', event_time + INTERVAL 2 HOUR) AS currenttimestamp
FROM {{elements}}
WHERE feed = 'quote' AND announces_quotes AND symbol IS NOT NULL AND event_time IS NOT NULL
