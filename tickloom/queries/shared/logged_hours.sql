-- The trade log rolled up per symbol and hour.
SELECT symbol, date_trunc('hour', currenttimestamp) AS hour_start,
       count(*) AS transaction_count, sum(trade_volume) AS total_trade_volume
FROM historical_trades
GROUP BY ALL
