SELECT symbol, count(*) AS trade_count, row_number() OVER (ORDER BY count(*) DESC, symbol) AS place
FROM historical_trades
GROUP BY symbol
