SELECT symbol, sellprice, buyprice, currenttimestamp
FROM (SELECT * FROM current_price UNION ALL BY NAME SELECT * FROM {{feed_quotes}})
QUALIFY row_number() OVER (PARTITION BY symbol
                           ORDER BY currenttimestamp DESC NULLS LAST, seq DESC NULLS LAST, pos DESC) = 1
