SELECT row_number() OVER (ORDER BY seq, pos) - 1 AS seq, received_at,
       event_time AS quote_time, symbol, bid_size, bid_price, ask_price, ask_size
FROM {{elements}}
WHERE feed = 'quote' AND channel = 'quote' AND announces_quotes
