SELECT seq, payload FROM {{messages}} WHERE feed = 'quote' AND announces_quotes
