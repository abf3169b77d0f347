WITH volumes AS (
    SELECT symbol, date_trunc('hour', trade_time) AS hour_start, sum(foreign_notional) AS volume
    FROM {{captured_trades}}
    GROUP BY ALL
), spreads AS (
    SELECT symbol, date_trunc('hour', quote_time) AS hour_start,
           avg((ask_price - bid_price) / bid_price * 100) AS spread
    FROM {{tradable_quotes}}
    GROUP BY ALL
), hours AS (
    SELECT symbol, spread,
           row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, hour_start)
               <= count(*) OVER (PARTITION BY symbol) // 2 AS busy
    FROM volumes JOIN spreads USING (symbol, hour_start)
)
SELECT symbol, count(*) FILTER (busy) AS busy_hours, count(*) FILTER (NOT busy) AS quiet_hours,
       avg(spread) FILTER (busy) AS busy_spread_pct, avg(spread) FILTER (NOT busy) AS quiet_spread_pct
FROM hours
GROUP BY symbol
HAVING count(*) >= 2
