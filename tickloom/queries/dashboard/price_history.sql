WITH quotes AS (
    SELECT * FROM {{two_sided_quotes}} QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY seq DESC) = 1
), ticks AS (
    SELECT symbol, TIMESTAMP '2024-10-28 12:30:45' - to_seconds(unnest(range(300))) AS tick
    FROM (SELECT DISTINCT symbol FROM quotes)
)
SELECT t.symbol, tick, bid_price AS buyprice, ask_price AS sellprice
FROM ticks t ASOF JOIN quotes q ON q.symbol = t.symbol AND q.quote_time <= t.tick
