-- uses: decoded_log_rows
SELECT m.blockchain, l.contract_address AS vtoken_address, event_name, block_time AS evt_block_time,
    block_number AS evt_block_number, tx_hash, log_index, l.user, amount, shares
FROM decoded_log_rows l
JOIN markets m ON m.vtoken_contract_address = l.contract_address
WHERE status = 'ok' AND m.blockchain = 'bnb' AND m.pool = 'Core' AND m.vtoken <> 'vNATV'
    AND block_time::DATE BETWEEN m.deployment_date AND DATE '2023-11-02'
