SELECT request_id, symbol, sellprice, buyprice
FROM api_requests JOIN current_price USING (symbol)
WHERE endpoint = 'current_price'
