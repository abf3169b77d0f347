SELECT seq, pos, trade_id, first_value(seq) OVER versions AS kept_seq,
       first_value(trade_volume) OVER versions AS kept_volume, trade_volume AS replay_volume,
       symbol <> first_value(symbol) OVER versions OR trade_volume <> first_value(trade_volume) OVER versions
           OR currenttimestamp <> first_value(currenttimestamp) OVER versions AS is_conflict
FROM (SELECT * FROM historical_trades UNION ALL BY NAME SELECT * FROM {{feed_trades}})
WINDOW versions AS (PARTITION BY trade_id ORDER BY seq NULLS FIRST, pos)
QUALIFY row_number() OVER versions > 1
