SELECT row_number() OVER (ORDER BY seq, pos) - 1 AS seq, received_at,
       event_time AS trade_time, symbol, side, trade_size, price,
       tick_direction, trade_id, gross_value, home_notional, foreign_notional, trade_type
FROM {{elements}}
WHERE feed = 'trade' AND channel = 'trade' AND announces_trades
