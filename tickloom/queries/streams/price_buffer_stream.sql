SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY quote_time)::INTEGER AS point_index,
       quote_time, buyprice, sellprice
FROM {{spaced_points}}
