SELECT row_number() OVER (ORDER BY sum(trade_volume) DESC, symbol)::INTEGER AS place, symbol,
       sum(trade_volume) AS total_volume
FROM historical_trades
WHERE currenttimestamp >= '2024-10-28 13:30:45'
GROUP BY symbol
QUALIFY place <= 3
