-- The complete new trades of the raw feed, in the form of the trade log.
SELECT seq, pos, trade_id, symbol, foreign_notional AS trade_volume, event_time + INTERVAL 2 HOUR AS currenttimestamp
FROM {{elements}}
WHERE feed = 'trade' AND announces_trades
  AND trade_id IS NOT NULL AND symbol IS NOT NULL AND foreign_notional IS NOT NULL AND event_time IS NOT NULL
