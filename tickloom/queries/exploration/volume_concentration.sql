SELECT symbol, n AS trades, max(whole) AS total_volume,
       round(sum((n + 1 - 2 * place) * v) / nullif(n * max(whole), 0), 9) AS gini,
       min(place) FILTER (reached / nullif(whole, 0) - 0.8 > 1e-9) AS trades_needed,
       sum(v) FILTER (place <= ceil(n / 100)) / nullif(max(whole), 0) AS top_percent_share
FROM (
    SELECT symbol, trade_volume AS v, row_number() OVER largest_first AS place, sum(v) OVER largest_first AS reached,
           count(*) OVER (PARTITION BY symbol) AS n, sum(v) OVER (PARTITION BY symbol) AS whole
    FROM historical_trades
    WHERE trade_volume >= 0
    WINDOW largest_first AS (PARTITION BY symbol ORDER BY trade_volume DESC, trade_id ROWS UNBOUNDED PRECEDING)
)
GROUP BY symbol, n
