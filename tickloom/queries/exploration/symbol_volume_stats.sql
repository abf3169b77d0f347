SELECT symbol, count(v) AS volume_count, avg(v) AS volume_mean, coalesce(sum(v), 0) AS volume_sum,
       min(v) AS volume_min, max(v) AS volume_max
FROM (
    SELECT symbol, foreign_notional AS v
    FROM trade_ticks
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
)
GROUP BY symbol
