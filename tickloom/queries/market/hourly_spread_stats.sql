WITH stood AS (
    SELECT symbol, quote_time AS since, lead(quote_time) OVER (PARTITION BY symbol ORDER BY quote_time, seq) AS until,
           (ask_price - bid_price) / bid_price * 100 AS spread, bid_price > ask_price AS crossed
    FROM {{tradable_quotes}}
), pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS micros
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start FROM stood)
)
SELECT symbol, hour_start, sum(micros) / 1e6 AS covered_seconds, sum(spread * micros) / sum(micros) AS mean_spread_pct,
       min(spread) AS min_spread_pct, max(spread) AS max_spread_pct,
       coalesce(sum(micros) FILTER (crossed), 0) / 1e6 AS crossed_seconds
FROM pieces
WHERE micros > 0
GROUP BY symbol, hour_start
