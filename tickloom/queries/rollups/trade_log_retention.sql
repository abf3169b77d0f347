SELECT symbol, count(DISTINCT date_trunc('hour', currenttimestamp)) FILTER (expired) AS archived_hours,
       count(*) FILTER (expired) AS archived_trades, coalesce(sum(trade_volume) FILTER (expired), 0) AS archived_volume,
       count(*) FILTER (NOT expired) AS kept_trades, coalesce(sum(trade_volume) FILTER (NOT expired), 0) AS kept_volume
FROM (SELECT *, currenttimestamp < '2024-10-25' AS expired FROM historical_trades)
GROUP BY symbol
