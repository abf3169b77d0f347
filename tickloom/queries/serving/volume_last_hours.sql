SELECT symbol, total_trade_volume FROM {{last_six_hours}}
