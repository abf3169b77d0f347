SELECT * FROM {{feed_trades}}
