SELECT symbol, row_number() OVER smallest_first AS point_index, point_index / count(*) OVER whole AS trade_share,
       sum(trade_volume) OVER smallest_first / nullif(sum(trade_volume) OVER whole, 0) AS volume_share
FROM historical_trades
WINDOW whole AS (PARTITION BY symbol),
       smallest_first AS (PARTITION BY symbol ORDER BY trade_volume, trade_id ROWS UNBOUNDED PRECEDING)
