-- The symbols offered to a user at the clock and a day later.
WITH clocks(as_of) AS (VALUES (TIMESTAMP '2024-10-28 14:30:45'), (TIMESTAMP '2024-10-29 14:30:45')),
busiest AS (
    SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY sum(trade_volume) DESC, symbol) AS place, symbol
    FROM clocks JOIN historical_trades ON currenttimestamp >= as_of - INTERVAL 1 HOUR
    GROUP BY as_of, symbol
)
SELECT as_of, place::INTEGER AS place, symbol, false AS is_fallback FROM busiest WHERE place <= 50
UNION ALL
SELECT as_of, unnest(range(1, 8))::INTEGER,
       unnest(['XBTUSD', 'ETHUSD', 'ADAUSD', 'SOLUSD', 'DOGEUSD', 'XRPUSD', 'LINKUSD']), true
FROM clocks WHERE as_of NOT IN (SELECT as_of FROM busiest)
