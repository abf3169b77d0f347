SELECT row_number() OVER (ORDER BY trade_volume DESC, currenttimestamp, trade_id)::INTEGER AS place, *,
       symbol || strftime(currenttimestamp, ' (%H:%M:%S)') AS trade_label
FROM historical_trades
QUALIFY place <= 10
