WITH trades AS (SELECT *, trade_time + INTERVAL 2 HOUR AS stored_time FROM {{captured_trades}})
SELECT symbol, date_trunc('hour', stored_time) AS hour_start,
       count(*) AS transaction_count, sum(foreign_notional) AS total_trade_volume
FROM trades
WHERE hour_start + INTERVAL 70 MINUTE <= (SELECT max(stored_time) FROM trades)
GROUP BY ALL
