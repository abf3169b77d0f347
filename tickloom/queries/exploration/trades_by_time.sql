SELECT *, row_number() OVER (ORDER BY currenttimestamp, trade_id) AS place FROM historical_trades
