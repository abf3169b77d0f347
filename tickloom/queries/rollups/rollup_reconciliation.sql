WITH stored AS (
    SELECT symbol, hour_start, count(*) AS runs,
           arg_max(transaction_count, id) AS stored_count, arg_max(total_trade_volume, id) AS stored_volume
    FROM symbol_stats_last_hour
    GROUP BY ALL
)
SELECT symbol, hour_start, coalesce(transaction_count, 0) AS log_count, coalesce(total_trade_volume, 0) AS log_volume,
       coalesce(runs, 0) AS stored_rows, stored_count, stored_volume,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN log_count = 0 THEN 'orphan'
            WHEN log_count <> stored_count THEN 'count_differs'
            WHEN abs(log_volume - stored_volume) > 0.01 THEN 'volume_differs'
            ELSE 'ok' END AS status
FROM {{logged_hours}} FULL JOIN stored USING (symbol, hour_start)
WHERE hour_start >= (SELECT date_trunc('hour', min(currenttimestamp)) FROM historical_trades)
  AND hour_start < '2024-10-28 14:00:00'
