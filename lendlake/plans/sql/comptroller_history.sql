-- uses: counted_parameters
WITH per_family AS (
    SELECT DISTINCT ON (blockchain, contract_address, source_family) *
    FROM counted_parameters
    WHERE event_name = 'comptroller'
    ORDER BY evt_block_time DESC, evt_index DESC, new_comptroller DESC NULLS LAST
), per_day AS (
    SELECT DISTINCT ON (blockchain, contract_address, evt_block_date) *
    FROM per_family
    ORDER BY evt_block_time DESC, evt_index DESC, new_comptroller DESC NULLS LAST
)
SELECT blockchain, contract_address AS vtoken_address, evt_block_date AS day,
    new_comptroller AS comptroller,
    lead(day) OVER (PARTITION BY blockchain, contract_address ORDER BY day) AS next_update_day
FROM per_day
