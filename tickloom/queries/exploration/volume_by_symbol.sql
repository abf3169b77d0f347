SELECT symbol, total_volume, total_volume / nullif(sum(total_volume) OVER (), 0) AS market_share,
       row_number() OVER (ORDER BY total_volume DESC, symbol) AS place
FROM (SELECT symbol, sum(trade_volume) AS total_volume FROM historical_trades GROUP BY symbol)
