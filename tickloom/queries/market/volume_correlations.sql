SELECT symbol, count(*) AS active_hours,
       CASE WHEN count(*) >= 3 AND min(volume) < max(volume) AND min(trades) < max(trades)
            THEN corr(volume, trades) END AS count_corr,
       CASE WHEN count(*) >= 3 AND min(volume) < max(volume) AND min(swing) < max(swing)
            THEN corr(volume, swing) END AS move_corr
FROM (
    SELECT symbol, count(*) AS trades, sum(foreign_notional) AS volume, ln(max(price) / min(price)) AS swing
    FROM {{priced_trades}}
    GROUP BY symbol, date_trunc('hour', trade_time)
)
GROUP BY symbol
