WITH minutes AS (
    SELECT symbol, date_trunc('minute', currenttimestamp) AS minute, count(*) AS trades
    FROM historical_trades GROUP BY ALL
)
SELECT request_id, r.symbol, n_minutes, r.symbol IS NOT NULL AND coalesce(n_minutes >= 0, false) AS is_valid,
       CASE WHEN is_valid THEN coalesce(sum(trades), 0)::BIGINT END AS number_of_trades
FROM api_requests r
LEFT JOIN minutes m
       ON m.symbol = r.symbol
      AND date_diff('minute', m.minute, date_trunc('minute', requested_at)) BETWEEN 1 AND n_minutes
WHERE endpoint = 'transactions_in_last_n_min'
GROUP BY request_id, r.symbol, n_minutes
