WITH trades AS (
    SELECT *, currenttimestamp >= '2024-10-28 08:00:00' AND currenttimestamp < '2024-10-28 14:00:00' AS in_six_hours
    FROM {{feed_trades}}
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq, pos) = 1
), prices AS (
    SELECT symbol, bid_price AS buyprice, ask_price AS sellprice
    FROM {{elements}}
    WHERE feed = 'quote' AND announces_quotes AND symbol IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, seq DESC, pos DESC) = 1
)
SELECT symbol, count(*) FILTER (in_six_hours) AS transactions_6h,
       coalesce(sum(trade_volume) FILTER (in_six_hours), 0) AS volume_6h,
       coalesce(sum(trade_volume) FILTER (currenttimestamp >= '2024-10-28 13:30:45'), 0) AS volume_1h,
       buyprice, sellprice
FROM trades FULL JOIN prices USING (symbol)
GROUP BY ALL
