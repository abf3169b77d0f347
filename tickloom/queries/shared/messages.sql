-- Both raw feeds. doc is null unless the payload is a JSON object.
SELECT *,
       coalesce((doc ->> '$.action') = 'insert', false) AS announces_trades,
       coalesce(json_exists(doc, '$.action'), false)
            AND (doc ->> '$.action') IS DISTINCT FROM 'partial' AS announces_quotes,
       CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS items
FROM (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM (SELECT 'trade' AS feed, * FROM trade_feed UNION ALL SELECT 'quote', * FROM quote_feed)
)
