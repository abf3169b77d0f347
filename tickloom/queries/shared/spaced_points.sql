-- Per symbol, the last 300 quotes that are at least half a second after the one accepted before.
SELECT symbol, unnest(
    list_reduce(
        list([{quote_time: quote_time, buyprice: bid_price, sellprice: ask_price}] ORDER BY seq),
        lambda kept, next: CASE WHEN next[1].quote_time >= kept[-1].quote_time + INTERVAL 500 MILLISECOND
                                THEN kept[-299:] || next ELSE kept END
    ), recursive := true)
FROM {{two_sided_quotes}}
GROUP BY symbol
