SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY sum(trade_volume) DESC, symbol)::INTEGER AS place,
       symbol, sum(trade_volume) AS total_volume
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, currenttimestamp) + to_minutes(unnest(range(5, 65, 5))) AS window_end
    FROM historical_trades
)
GROUP BY window_end, symbol
QUALIFY place <= 3
