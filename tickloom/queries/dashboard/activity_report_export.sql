SELECT kind, symbol, row_number() OVER (PARTITION BY kind ORDER BY amount DESC, symbol) AS place, amount, amount_text,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM (
    SELECT symbol, unnest(['transactions', 'volume']) AS kind,
           unnest([total_transaction_count, total_trade_volume]) AS amount,
           unnest([total_transaction_count::VARCHAR, format('{:,.2f}', total_trade_volume)]) AS amount_text
    FROM {{last_six_hours}}
)
