SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start, count(*) AS messages,
       count(*) FILTER (announces_quotes) AS forwarded,
       coalesce(sum(len(items)) FILTER (announces_quotes), 0)::BIGINT AS row_count, row_count > 0 AS written
FROM {{messages}}
WHERE feed = 'quote'
GROUP BY batch_start
