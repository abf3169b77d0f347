-- The logged volumes from the largest down, with their running share.
SELECT row_number() OVER largest_first - 1 AS idx, trade_volume,
       sum(trade_volume) OVER largest_first / nullif(sum(trade_volume) OVER (), 0) AS cumulative_share
FROM historical_trades
WINDOW largest_first AS (ORDER BY trade_volume DESC, trade_id ROWS UNBOUNDED PRECEDING)
