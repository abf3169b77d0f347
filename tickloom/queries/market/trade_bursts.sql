WITH marked AS (
    SELECT *, currenttimestamp - INTERVAL 1 SECOND >= lag(currenttimestamp) OVER in_time AS breaks
    FROM historical_trades
    WINDOW in_time AS (PARTITION BY symbol ORDER BY currenttimestamp)
)
SELECT symbol, min(currenttimestamp) AS burst_start, max(currenttimestamp) AS burst_end,
       count(*) AS trade_count, sum(trade_volume) AS total_volume
FROM (SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY symbol ORDER BY currenttimestamp) AS run FROM marked)
GROUP BY symbol, run
HAVING count(*) >= 2
