-- The first complete delivery of each captured trade.
SELECT * FROM trade_ticks
WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND trade_time IS NOT NULL AND foreign_notional IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
