-- uses: counted_parameters
SELECT blockchain, contract_address AS vtoken_address, evt_block_date AS day,
    avg(new_mantissa::DOUBLE / 1e18) AS reserve_factor,
    lead(day) OVER (PARTITION BY blockchain, contract_address ORDER BY day) AS next_update_day
FROM counted_parameters
WHERE event_name = 'reserve_factor'
GROUP BY blockchain, contract_address, day
