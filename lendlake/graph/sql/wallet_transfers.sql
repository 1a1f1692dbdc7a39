-- uses: lending_markets
SELECT DISTINCT t.*, m.vtoken_address
FROM token_transfers t
JOIN lending_markets m ON m.blockchain = t.blockchain AND m.vtoken_address = t.contract_address
WHERE amount > 0 AND from_address <> to_address
    AND from_address NOT IN (contract_address, '0x' || repeat('0', 40))
    AND to_address NOT IN (contract_address, '0x' || repeat('0', 40))
