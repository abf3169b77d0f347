SELECT seq, pos, event_time AS quote_time, symbol, bid_size, bid_price, ask_price, ask_size
FROM {{elements}}
WHERE feed = 'quote'
