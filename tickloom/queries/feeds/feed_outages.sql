SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from, received_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT 'trade' AS feed, received_at FROM trade_feed UNION SELECT 'quote', received_at FROM quote_feed)
QUALIFY silent_seconds > 60
