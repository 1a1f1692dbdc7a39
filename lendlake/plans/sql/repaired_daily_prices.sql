SELECT p.* REPLACE (
    CASE WHEN p.feed = 'main' AND p.blockchain = 'bnb' AND p.symbol = 'xOrlBTC' AND p.price > 1e6
         THEN (SELECT max(b.price) FROM prices_day b
               WHERE b.feed = 'main' AND b.blockchain = 'bitcoin'
                 AND b.contract_address = '0x' || repeat('0', 40) AND b.price_time = p.price_time)
         ELSE p.price END AS price)
FROM prices_day p
