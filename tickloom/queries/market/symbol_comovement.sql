WITH trades AS {{priced_trades}},
leaders AS (SELECT symbol FROM trades GROUP BY symbol ORDER BY sum(foreign_notional) DESC, symbol LIMIT 50),
closes AS (
    SELECT symbol, date_trunc('hour', trade_time) AS hour_start, last(price ORDER BY trade_time, seq) AS price
    FROM trades SEMI JOIN leaders USING (symbol)
    GROUP BY symbol, hour_start
), moves AS (
    SELECT c.symbol, c.hour_start, ln(c.price / p.price) AS r
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(y.r) AS shared_hours,
       CASE WHEN count(y.r) >= 3 AND count(DISTINCT x.r) FILTER (y.r IS NOT NULL) > 1 AND count(DISTINCT y.r) > 1
            THEN corr(x.r, y.r) END AS return_corr
FROM leaders a JOIN leaders b ON a.symbol < b.symbol
LEFT JOIN moves x ON x.symbol = a.symbol
LEFT JOIN moves y ON y.symbol = b.symbol AND y.hour_start = x.hour_start
GROUP BY a.symbol, b.symbol
