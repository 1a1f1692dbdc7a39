-- uses: family_contracts
SELECT * FROM user_events
ANTI JOIN family_contracts ON source_family = family AND contract_address NOT IN contracts
