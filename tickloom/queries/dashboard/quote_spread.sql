SELECT DISTINCT seq, symbol, quote_time, bid_price AS buyprice, ask_price AS sellprice, ask_price - bid_price AS spread,
       round_even(spread / nullif(bid_price, 0) * 100 * 10000, 0) / 10000 AS spread_pct
FROM quote_ticks
