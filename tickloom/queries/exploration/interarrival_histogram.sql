WITH gaps AS (SELECT time_diff AS g FROM {{gaps}} WHERE time_diff IS NOT NULL),
extremes AS (
    SELECT min(g) - if(min(g) = max(g), 0.5, 0) AS a, max(g) + if(min(g) = max(g), 0.5, 0) AS b
    FROM gaps
    HAVING count(*) > 0
), bins AS (
    SELECT bin, a + bin * ((b - a) / 50) AS lo, if(bin = 49, b, a + (bin + 1) * ((b - a) / 50)) AS hi
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM extremes)
)
SELECT *, (SELECT count(*) FROM gaps WHERE g >= lo AND (g < hi OR bin = 49)) AS gap_count FROM bins
