SELECT symbol,
       list({hour_start: strftime(hour_start, '%Y-%m-%dT%H:%M:%S'),
             transaction_count: transaction_count,
             total_trade_volume: total_trade_volume} ORDER BY hour_start) AS series
FROM {{last_twelve_hours}}
GROUP BY symbol
