-- Each two-sided quote whose prices are positive, once.
SELECT * FROM {{two_sided_quotes}} WHERE bid_price > 0 AND ask_price > 0
