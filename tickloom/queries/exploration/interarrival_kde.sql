WITH sample AS (
    SELECT v, count(*) OVER () AS n, min(v) OVER () AS a, max(v) OVER () AS b,
           stddev_samp(v) OVER () * pow(n, -0.2) AS h
    FROM (SELECT time_diff AS v FROM {{gaps}} WHERE time_diff IS NOT NULL)
), curve AS (
    SELECT grid_index, x, n, a, b, sum(exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, unnest(range(200))::INTEGER AS grid_index, a + grid_index * (b - a) / 199 AS x
          FROM sample WHERE a < b)
    GROUP BY grid_index, x, n, a, b
)
SELECT grid_index, x, if(height < 1e-30, 0, height) AS density, density * n * (b - a) / 50 AS scaled FROM curve
