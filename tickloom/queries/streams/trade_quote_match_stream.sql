SELECT t.trade_id, t.symbol, t.trade_time, count(q.seq) OVER (PARTITION BY t.trade_id) AS quote_count,
       q.quote_time, q.bid_price, q.ask_price
FROM (
    SELECT *, unnest(list_distinct([date_trunc('minute', trade_time - to_seconds(back)) FOR back IN [0, 10]])) AS minute
    FROM {{captured_trades}}
) t
LEFT JOIN {{tradable_quotes}} q
       ON q.symbol = t.symbol AND date_trunc('minute', q.quote_time) = t.minute
      AND q.quote_time BETWEEN t.trade_time - INTERVAL 10 SECOND AND t.trade_time
      AND q.received_at <= t.received_at + INTERVAL 10 SECOND
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY q.quote_time DESC NULLS LAST, q.seq DESC) = 1
