SELECT symbol, currenttimestamp AS first_time, trade_id AS first_trade_id,
       row_number() OVER (ORDER BY currenttimestamp, trade_id) AS place
FROM (SELECT DISTINCT ON (symbol) * FROM historical_trades ORDER BY currenttimestamp, trade_id)
