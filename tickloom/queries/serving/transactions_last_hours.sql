SELECT symbol, total_transaction_count FROM {{last_six_hours}}
