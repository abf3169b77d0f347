SELECT *, CASE WHEN count(*) OVER recent = 50 THEN avg(trade_volume) OVER recent END AS rolling_mean
FROM historical_trades
WINDOW recent AS (ORDER BY currenttimestamp, trade_id ROWS 49 PRECEDING)
