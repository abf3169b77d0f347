-- Each logged symbol's exact quartiles of volume, and its box plot fences.
SELECT symbol, q[1] AS q1, q[2] AS q2, q[3] AS q3, q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
FROM (
    SELECT symbol, [v[k // 4 + 1] + (v[(k + 3) // 4 + 1] - v[k // 4 + 1]) * (k % 4 / 4) FOR k IN [n, 2 * n, 3 * n]] AS q
    FROM (SELECT symbol, list_sort(list(trade_volume)) AS v, count(*) - 1 AS n FROM historical_trades GROUP BY symbol)
)
