SELECT DISTINCT blockchain, contract_address, price_time, price
FROM prices_minute
WHERE isfinite(price) AND price > 0
