SELECT symbol, as_of_hour, count(*)::INTEGER AS hours_present,
       sum(transaction_count)::BIGINT AS total_transaction_count, sum(total_trade_volume) AS total_trade_volume
FROM (SELECT *, hour_start + to_hours(unnest(range(1, 7))) AS as_of_hour FROM {{rollups}})
GROUP BY symbol, as_of_hour
