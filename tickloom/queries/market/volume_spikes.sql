WITH hours AS {{logged_hours}}
SELECT h.symbol, h.hour_start, h.total_trade_volume AS volume,
       avg(coalesce(b.total_trade_volume, 0)) AS baseline_mean,
       stddev_samp(coalesce(b.total_trade_volume, 0)) AS baseline_std,
       (volume - baseline_mean) / baseline_std AS z_score
FROM (SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS earlier FROM hours) h
LEFT JOIN hours b ON b.symbol = h.symbol AND b.hour_start = h.earlier
WHERE h.hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR
GROUP BY h.symbol, h.hour_start, h.total_trade_volume
HAVING count(DISTINCT coalesce(b.total_trade_volume, 0)) > 1 AND z_score > 3
