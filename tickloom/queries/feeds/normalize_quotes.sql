SELECT * FROM {{feed_quotes}}
