SELECT symbol, date_trunc('minute', trade_time) AS minute_start,
       first(price ORDER BY trade_time, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, seq) AS close_price, count(*) AS trade_count, sum(foreign_notional) AS volume,
       coalesce(sum(foreign_notional) FILTER (side = 'Buy'), 0) AS buy_volume,
       sum(price * home_notional) FILTER (home_notional > 0) / sum(home_notional) FILTER (home_notional > 0) AS vwap
FROM {{priced_trades}}
GROUP BY symbol, minute_start
