SELECT g.symbol, hour_of_day, count(trade_id) AS transaction_count, coalesce(sum(trade_volume), 0) AS total_volume,
       count(trade_id) / sum(count(trade_id)) OVER (PARTITION BY g.symbol) AS trade_share,
       row_number() OVER (PARTITION BY g.symbol ORDER BY count(trade_id) DESC, hour_of_day) = 1 AS is_peak
FROM (SELECT symbol, unnest(range(24))::INTEGER AS hour_of_day FROM (SELECT DISTINCT symbol FROM historical_trades)) g
LEFT JOIN historical_trades t ON t.symbol = g.symbol AND hour(currenttimestamp) = hour_of_day
GROUP BY g.symbol, hour_of_day
