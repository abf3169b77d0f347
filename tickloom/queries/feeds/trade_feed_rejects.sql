SELECT seq, -1 AS pos, 'malformed' AS reason FROM {{messages}} WHERE feed = 'trade' AND doc IS NULL
UNION ALL
SELECT seq, pos,
       CASE WHEN trade_id IS NULL THEN 'trdMatchID'
            WHEN symbol IS NULL THEN 'symbol'
            WHEN foreign_notional IS NULL THEN 'foreignNotional'
            WHEN event_time IS NULL THEN 'timestamp' END AS reason
FROM {{elements}}
WHERE feed = 'trade' AND announces_trades AND reason IS NOT NULL
