-- Each logged trade with the seconds since the one before it.
SELECT trade_id, symbol, currenttimestamp,
       (epoch_us(currenttimestamp) - lag(epoch_us(currenttimestamp)) OVER (ORDER BY currenttimestamp, trade_id)) / 1e6
           AS time_diff
FROM historical_trades
