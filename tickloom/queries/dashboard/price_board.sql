SELECT symbol, place, buyprice, sellprice, sellprice - buyprice AS spread,
       round_even(spread / nullif(buyprice, 0) * 100 * 10000, 0) / 10000 AS spread_pct,
       CASE WHEN buyprice > -1 THEN ln(1 + buyprice) END AS log_buy,
       CASE WHEN sellprice > -1 THEN ln(1 + sellprice) END AS log_sell
FROM {{offered_symbols}} JOIN current_price USING (symbol)
WHERE as_of = '2024-10-28 14:30:45'
