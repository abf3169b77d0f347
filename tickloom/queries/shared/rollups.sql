-- The newest run of each stored symbol and hour.
SELECT symbol, hour_start, transaction_count, total_trade_volume
FROM symbol_stats_last_hour
QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY id DESC) = 1
