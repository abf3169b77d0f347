-- The readable records among the CSV lines.
WITH split AS (
    SELECT [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM trade_csv_lines
), typed AS (
    SELECT f,
           CASE WHEN regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN f[3]::DOUBLE END AS trade_volume,
           CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
                THEN try_cast(f[4][:26] AS TIMESTAMP)
                WHEN regexp_full_match(f[4], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(f[4], '%m/%d/%Y %H:%M:%S') END AS currenttimestamp
    FROM split
    WHERE len(f) = 4
)
SELECT f[1] AS trade_id, f[2] AS symbol, trade_volume, currenttimestamp,
       coalesce(length(f[4]) > 26, false) AS time_was_cut
FROM typed
WHERE (f[3] IS NULL) = (trade_volume IS NULL) AND (f[4] IS NULL) = (currenttimestamp IS NULL)
