WITH trades AS (
    SELECT * FROM {{csv_trades}} WHERE symbol IS NOT NULL AND trade_volume IS NOT NULL AND currenttimestamp IS NOT NULL
), gaps AS (
    SELECT (epoch_us(currenttimestamp) - lag(epoch_us(currenttimestamp)) OVER (ORDER BY currenttimestamp)) / 1e6 AS gap
    FROM trades
), shares AS (
    SELECT idx, sum(trade_volume) OVER (ORDER BY idx) / nullif(sum(trade_volume) OVER (), 0) AS share
    FROM (SELECT row_number() OVER (ORDER BY trade_volume DESC) - 1 AS idx, trade_volume FROM trades)
)
SELECT count(*) AS trades, count(DISTINCT symbol) AS symbols, sum(trade_volume) AS total_volume,
       median(trade_volume) AS median_volume, max(trade_volume) AS max_volume,
       (SELECT symbol FROM trades GROUP BY 1 ORDER BY sum(trade_volume) DESC, 1 LIMIT 1) AS top_symbol,
       (SELECT date_trunc('minute', currenttimestamp) FROM trades GROUP BY 1 ORDER BY sum(trade_volume) DESC, 1 LIMIT 1)
           AS peak_minute,
       (SELECT median(gap) FROM gaps) AS median_gap_seconds,
       (SELECT min(idx) FROM shares WHERE share > 0.8) / count(*) * 100 AS pareto_percent
FROM trades
