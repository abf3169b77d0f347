WITH traded AS (
    SELECT date_trunc('minute', currenttimestamp) AS minute_start, sum(trade_volume) AS total
    FROM historical_trades GROUP BY 1
)
SELECT minute_start, coalesce(total, 0) AS volume
FROM (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
      FROM traded)
LEFT JOIN traded USING (minute_start)
