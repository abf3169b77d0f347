-- Every element of both feeds, with all trade and quote fields typed.
SELECT feed, seq, received_at, channel, announces_trades, announces_quotes, (place - 1)::INTEGER AS pos,
       CASE WHEN regexp_full_match(e ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
            THEN try_cast(e ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
       e ->> 'symbol' AS symbol,
       e ->> 'side' AS side,
       try_cast((e -> 'size')::VARCHAR AS BIGINT) AS trade_size,
       [x FOR x IN [try_cast((e -> 'price')::VARCHAR AS DOUBLE)] IF isfinite(x)][1] AS price,
       e ->> 'tickDirection' AS tick_direction,
       e ->> 'trdMatchID' AS trade_id,
       try_cast((e -> 'grossValue')::VARCHAR AS BIGINT) AS gross_value,
       [x FOR x IN [try_cast((e -> 'homeNotional')::VARCHAR AS DOUBLE)] IF isfinite(x)][1] AS home_notional,
       [x FOR x IN [try_cast((e -> 'foreignNotional')::VARCHAR AS DOUBLE)] IF isfinite(x)][1] AS foreign_notional,
       e ->> 'trdType' AS trade_type,
       try_cast((e -> 'bidSize')::VARCHAR AS BIGINT) AS bid_size,
       [x FOR x IN [try_cast((e -> 'bidPrice')::VARCHAR AS DOUBLE)] IF isfinite(x)][1] AS bid_price,
       [x FOR x IN [try_cast((e -> 'askPrice')::VARCHAR AS DOUBLE)] IF isfinite(x)][1] AS ask_price,
       try_cast((e -> 'askSize')::VARCHAR AS BIGINT) AS ask_size
FROM (
    SELECT feed, seq, received_at, doc ->> '$.table' AS channel, announces_trades, announces_quotes,
           unnest(items) AS e, generate_subscripts(items, 1) AS place
    FROM {{messages}}
)
