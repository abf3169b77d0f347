SELECT DISTINCT seq, symbol, ask_price AS sellprice, bid_price AS buyprice,
       date_trunc('millisecond', quote_time + INTERVAL 2 HOUR) AS currenttimestamp
FROM quote_ticks
