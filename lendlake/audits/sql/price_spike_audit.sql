-- uses: positive_ticks
SELECT t.blockchain, t.contract_address, t.price_time, t.price, median(n.price) AS median_price,
    count(*) AS neighbours
FROM positive_ticks t
JOIN positive_ticks n ON n.blockchain = t.blockchain AND n.contract_address = t.contract_address
    AND n.price_time <> t.price_time AND abs(epoch(n.price_time - t.price_time)) <= 600
GROUP BY t.blockchain, t.contract_address, t.price_time, t.price
HAVING neighbours >= 3 AND t.price NOT BETWEEN median_price / 5 AND median_price * 5
