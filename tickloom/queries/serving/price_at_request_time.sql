WITH known AS (
    SELECT DISTINCT symbol, received_at,
           max({quote_time: quote_time, seq: seq, buyprice: bid_price, sellprice: ask_price})
               OVER (PARTITION BY symbol ORDER BY received_at) AS best
    FROM quote_ticks
    WHERE quote_time IS NOT NULL
)
SELECT request_id, r.symbol, best.quote_time, best.buyprice, best.sellprice
FROM (SELECT *, requested_at - INTERVAL 2 HOUR AS utc FROM api_requests WHERE endpoint = 'current_price') r
ASOF LEFT JOIN known ON known.symbol = r.symbol AND known.received_at <= r.utc
