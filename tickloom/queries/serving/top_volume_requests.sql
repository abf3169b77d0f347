SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sum(trade_volume) DESC, t.symbol)::INTEGER AS place,
       t.symbol, sum(trade_volume) AS total_volume
FROM api_requests JOIN historical_trades t ON currenttimestamp BETWEEN requested_at - INTERVAL 1 HOUR AND requested_at
WHERE endpoint = 'top_n_highest_volumes'
GROUP BY request_id, top_n, t.symbol
QUALIFY place <= top_n
