SELECT symbol, hour_start, count(*) AS transaction_count, sum(foreign_notional) AS total_volume,
       count(*) FILTER (lateness >= 0) AS late_count, sum(foreign_notional) FILTER (lateness >= 0) AS late_volume,
       max(lateness) AS max_late_seconds
FROM (
    SELECT *, date_trunc('hour', trade_time) AS hour_start,
           (epoch_us(received_at) - epoch_us(hour_start + INTERVAL 1 HOUR)) / 1e6 AS lateness
    FROM {{captured_trades}}
)
GROUP BY symbol, hour_start
HAVING late_count > 0
