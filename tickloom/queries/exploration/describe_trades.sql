SELECT 'trade_volume' AS column_name, count(*) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT trade_volume AS v FROM historical_trades)
UNION ALL
SELECT 'currenttimestamp', count(*), avg(v), NULL, min(v),
       quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)
FROM (SELECT epoch_us(currenttimestamp) / 1e6 AS v FROM historical_trades)
