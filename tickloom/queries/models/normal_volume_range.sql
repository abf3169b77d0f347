WITH RECURSIVE passes(symbol, number, trades, kept) AS (
    SELECT symbol, 0, count(*), list(trade_volume) FROM historical_trades GROUP BY symbol
    UNION ALL
    SELECT symbol, number + 1, trades, trimmed
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * deviation] AS trimmed
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE number < 10 AND list_min(kept) < list_max(kept) AND len(trimmed) < len(kept)
)
SELECT symbol, number AS rounds, len(kept) AS kept_trades, trades - len(kept) AS removed_trades,
       list_min(kept) AS normal_min, list_avg(kept) AS normal_mean, list_max(kept) AS normal_max
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY symbol)
