SELECT channel, seq, pos, symbol, event_time
FROM {{elements}}
WHERE channel = feed AND symbol IN ('XBTUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT', 'LINKUSDT')
