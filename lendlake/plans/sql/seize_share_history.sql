SELECT blockchain, contract_address AS vtoken_address, evt_block_date AS day,
    max(new_mantissa)::DOUBLE / 1e18 AS seize_share,
    lead(day) OVER (PARTITION BY blockchain, contract_address ORDER BY day) AS next_update_day
FROM parameter_events
WHERE event_name = 'seize_share' AND source_family = 'multichain'
GROUP BY blockchain, contract_address, day
