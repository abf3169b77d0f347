SELECT row_number() OVER (ORDER BY hour_start DESC, symbol) AS place, symbol,
       strftime(hour_start, '%Y-%m-%d %H:00') AS hour_label, transaction_count, total_trade_volume,
       format('{:,.2f}', total_trade_volume) AS volume_text,
       CASE WHEN transaction_count > -1 THEN ln(1 + transaction_count) END AS log_count,
       CASE WHEN total_trade_volume > -1 THEN ln(1 + total_trade_volume) END AS log_volume
FROM {{last_twelve_hours}}
