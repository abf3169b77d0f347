WITH extremes AS (
    SELECT min(trade_volume) - if(min(trade_volume) = max(trade_volume), 0.5, 0) AS a,
           max(trade_volume) + if(min(trade_volume) = max(trade_volume), 0.5, 0) AS b
    FROM historical_trades
    HAVING count(*) > 0
), bins AS (
    SELECT bin, a + bin * ((b - a) / 50) AS lo, if(bin = 49, b, a + (bin + 1) * ((b - a) / 50)) AS hi
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM extremes)
)
SELECT *, (SELECT count(*)
           FROM historical_trades
           WHERE trade_volume >= lo AND (trade_volume < hi OR bin = 49)) AS trade_count
FROM bins
