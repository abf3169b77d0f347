SELECT asked.symbol, count(trade_id) AS number_of_trades
FROM (VALUES ('XBTUSDT'), ('XBTUSD')) asked(symbol)
LEFT JOIN historical_trades t
       ON t.symbol = asked.symbol AND currenttimestamp >= '2024-10-28 14:25:00'
      AND currenttimestamp < '2024-10-28 14:30:00'
GROUP BY asked.symbol
