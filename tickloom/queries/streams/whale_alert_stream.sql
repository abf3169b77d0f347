SELECT trade_id, symbol, trade_time, foreign_notional AS trade_volume, fence_hi AS fence
FROM {{captured_trades}} JOIN {{fences}} USING (symbol)
WHERE foreign_notional > fence_hi
