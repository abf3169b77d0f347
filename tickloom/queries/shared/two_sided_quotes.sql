-- Each captured quote that has a symbol, a time and both prices, once.
SELECT DISTINCT * FROM quote_ticks
WHERE symbol IS NOT NULL AND quote_time IS NOT NULL AND bid_price IS NOT NULL AND ask_price IS NOT NULL
