-- uses: lending_markets
SELECT action, t.blockchain, m.vtoken_address,
    if(action = 'transfer in', to_address, from_address) AS "user",
    block_time AS evt_block_time, block_number AS evt_block_number, tx_hash, evt_index,
    amount AS amount_vtoken
FROM (SELECT *, unnest(['transfer in', 'transfer out']) AS action FROM token_transfers) t
JOIN lending_markets m ON m.blockchain = t.blockchain AND m.vtoken_address = t.contract_address
WHERE amount > 0 AND if(action = 'transfer in', to_address, from_address)
    NOT IN (m.vtoken_address, '0x' || repeat('0', 40))
