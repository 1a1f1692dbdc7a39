SELECT DISTINCT blockchain, contract_address, price_time, price
FROM prices_minute
WHERE price IS NOT NULL AND (blockchain = 'bnb' AND symbol = 'xOrlBTC' AND price > 1e6) IS NOT TRUE
