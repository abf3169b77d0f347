WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM trade_ticks) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
described AS (SELECT column_name, column_type, row_number() OVER ()::INTEGER AS ordinal FROM (DESCRIBE trade_ticks))
SELECT column_name, ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS dtype,
       non_null, (SELECT count(*) FROM trade_ticks) AS row_count
FROM described JOIN counts USING (column_name)
