WITH per_family AS (
    SELECT blockchain, contract_address AS comptroller, vtoken_address, evt_block_date AS day,
        source_family, avg(new_mantissa::DOUBLE / 1e18) AS family_mean
    FROM parameter_events
    WHERE event_name = 'incentive' AND coalesce(pool_id, 0) = 0
        AND NOT (source_family = 'multichain' AND blockchain = 'bnb')
    GROUP BY ALL
), daily AS (
    SELECT blockchain, comptroller, vtoken_address, day, avg(family_mean) AS liquidation_mantissa
    FROM per_family
    GROUP BY ALL
)
SELECT d.*, (
    SELECT min(n.day) FROM daily n
    WHERE n.blockchain = d.blockchain AND n.comptroller = d.comptroller AND CASE
        WHEN d.vtoken_address IS NOT NULL THEN n.vtoken_address = d.vtoken_address AND n.day > d.day
        WHEN n.vtoken_address IS NOT NULL THEN n.day >= d.day
        ELSE n.day > d.day END
    ) AS next_update_day
FROM daily d
