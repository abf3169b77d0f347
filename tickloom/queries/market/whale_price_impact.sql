WITH trades AS {{captured_trades}},
fences AS (
    SELECT symbol, [v[k // 4 + 1] + (v[(k + 3) // 4 + 1] - v[k // 4 + 1]) * (k % 4 / 4) FOR k IN [n, 3 * n]] AS q
    FROM (SELECT symbol, list_sort(list(foreign_notional)) AS v, count(*) - 1 AS n FROM trades GROUP BY symbol)
), mids AS (SELECT symbol, quote_time, (bid_price + ask_price) / 2 AS mid FROM {{standing_quotes}})
SELECT t.symbol, foreign_notional > q[2] + 1.5 * (q[2] - q[1]) AS is_whale, count(*) AS trade_count,
       avg(abs(m1.mid - m0.mid) / m0.mid * 100) AS mean_move_pct,
       max(abs(m1.mid - m0.mid) / m0.mid * 100) AS max_move_pct
FROM trades t
JOIN fences f ON f.symbol = t.symbol
ASOF JOIN mids m0 ON m0.symbol = t.symbol AND m0.quote_time <= t.trade_time
ASOF JOIN mids m1 ON m1.symbol = t.symbol AND m1.quote_time <= t.trade_time + INTERVAL 60 SECOND
GROUP BY t.symbol, is_whale
