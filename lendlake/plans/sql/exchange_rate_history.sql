-- uses: family_contracts
SELECT blockchain, contract_address AS vtoken_address, call_block_date AS day,
    avg(output_0::DOUBLE) AS exchange_rate_raw,
    lead(day) OVER (PARTITION BY blockchain, vtoken_address ORDER BY day) AS next_update_day
FROM rate_calls
ANTI JOIN family_contracts ON source_family = family AND contract_address NOT IN contracts
WHERE call_success
GROUP BY blockchain, vtoken_address, day
