SELECT t.symbol, count(*) AS logged_trades, max(t.currenttimestamp) AS last_trade_time,
       (SELECT count(*) FROM {{rollups}} r WHERE r.symbol = t.symbol) AS rolled_up_hours, buyprice, sellprice
FROM historical_trades t LEFT JOIN current_price p ON p.symbol = t.symbol
GROUP BY t.symbol, buyprice, sellprice
