SELECT trade_id, t.symbol, trade_time, price, quote_time, bid_price, ask_price,
       CASE side WHEN 'Buy' THEN price - ask_price WHEN 'Sell' THEN bid_price - price END AS slippage
FROM {{priced_trades}} t
ASOF LEFT JOIN {{standing_quotes}} q ON q.symbol = t.symbol AND q.quote_time <= t.trade_time
