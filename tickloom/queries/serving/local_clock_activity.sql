WITH clocks(as_of, stored) AS (
    VALUES (TIMESTAMP '2024-10-26 14:30:45', TIMESTAMP '2024-10-26 13:30:45'),
           (TIMESTAMP '2024-10-27 04:30:45', TIMESTAMP '2024-10-27 04:30:45'),
           (TIMESTAMP '2024-10-28 14:30:45', TIMESTAMP '2024-10-28 14:30:45')
), seen AS (
    SELECT *, currenttimestamp < date_trunc('hour', stored) AS in_six_hours
    FROM clocks
    JOIN historical_trades ON currenttimestamp BETWEEN date_trunc('hour', stored) - INTERVAL 6 HOUR AND stored
), totals AS (
    SELECT as_of, symbol,
           (max(currenttimestamp) - INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Kyiv' AS last_trade,
           count(*) FILTER (in_six_hours) AS transactions_6h,
           coalesce(sum(trade_volume) FILTER (in_six_hours), 0) AS volume_6h,
           sum(trade_volume) FILTER (currenttimestamp >= stored - INTERVAL 1 HOUR) AS volume_1h
    FROM seen
    GROUP BY as_of, symbol
)
SELECT *, CASE WHEN volume_1h IS NOT NULL THEN row_number() OVER ranking END AS place,
       CASE WHEN volume_1h > -1 THEN ln(1 + volume_1h) END AS log_volume
FROM totals
WINDOW ranking AS (PARTITION BY as_of ORDER BY volume_1h DESC NULLS LAST, symbol)
