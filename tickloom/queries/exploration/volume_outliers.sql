SELECT trade_id, symbol, trade_volume, currenttimestamp, fence_lo, fence_hi
FROM historical_trades JOIN {{fences}} USING (symbol)
WHERE trade_volume < fence_lo OR trade_volume > fence_hi
