SELECT seq, payload FROM {{messages}} WHERE feed = 'trade' AND announces_trades
