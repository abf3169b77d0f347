SELECT symbol, local_date,
       ((epoch(timezone('Europe/Kyiv', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Kyiv', local_date::TIMESTAMP))) / 3600)::INTEGER AS day_hours,
       count(*) AS transaction_count, sum(trade_volume) AS total_trade_volume,
       count(*) FILTER (currenttimestamp::DATE <> local_date) AS moved_count
FROM (
    SELECT *, timezone('Europe/Kyiv', timezone('UTC', currenttimestamp - INTERVAL 2 HOUR))::DATE AS local_date
    FROM historical_trades
)
GROUP BY symbol, local_date
