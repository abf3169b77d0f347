SELECT symbol, sum(transaction_count)::BIGINT AS total_transaction_count, sum(total_trade_volume) AS total_trade_volume
FROM {{rollups}}
WHERE hour_start >= '2024-10-28 08:00:00' AND hour_start < '2024-10-28 14:00:00'
GROUP BY symbol
