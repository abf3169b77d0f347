SELECT symbol, sellprice, buyprice
FROM current_price
WHERE symbol IN ('XBTUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT', 'LINKUSDT')
