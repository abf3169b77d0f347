SELECT symbol, q1, q2, q3,
       least(q1, min(trade_volume) FILTER (trade_volume >= fence_lo)) AS whisker_lo,
       greatest(q3, max(trade_volume) FILTER (trade_volume <= fence_hi)) AS whisker_hi
FROM historical_trades JOIN {{fences}} USING (symbol)
GROUP BY symbol, q1, q2, q3
