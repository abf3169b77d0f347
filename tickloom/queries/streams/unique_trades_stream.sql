SELECT trade_id, seq, symbol, foreign_notional AS trade_volume, trade_time + INTERVAL 2 HOUR AS currenttimestamp
FROM {{captured_trades}}
