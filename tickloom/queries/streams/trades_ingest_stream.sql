SELECT trade_id, symbol, trade_volume, currenttimestamp
FROM (SELECT * FROM historical_trades UNION ALL BY NAME SELECT * FROM {{feed_trades}})
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq NULLS FIRST, pos) = 1
