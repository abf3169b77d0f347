SELECT row_number() OVER (ORDER BY currenttimestamp, trade_id)::INTEGER AS place, *
FROM historical_trades
WHERE symbol = 'XBTUSDT'
QUALIFY place <= 10
