-- uses: family_contracts
SELECT a.blockchain, contract_address, source_family,
    CASE
        WHEN contract_address NOT IN contracts THEN 'stray'
        WHEN m.blockchain IS NULL THEN 'unregistered'
        WHEN coalesce(vtoken, 'SYNTH') = 'SYNTH' THEN 'excluded'
        WHEN evt_block_time < deployment_date THEN 'before_deployment'
    END AS reason,
    count(event_name) AS event_rows, count(total_borrows) AS accrual_rows,
    count(DISTINCT evt_tx_hash) AS transactions,
    min(evt_block_time) AS first_seen, max(evt_block_time) AS last_seen
FROM (SELECT * FROM user_events UNION ALL BY NAME SELECT * FROM accruals) a
LEFT JOIN family_contracts ON family = source_family
LEFT JOIN markets m ON m.blockchain = a.blockchain AND m.vtoken_contract_address = contract_address
WHERE reason IS NOT NULL
GROUP BY ALL
