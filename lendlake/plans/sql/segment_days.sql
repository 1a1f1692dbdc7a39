-- uses: calendar, prime_status_history
WITH status_days AS (
    SELECT * REPLACE (if(kind = 'emode', 'bnb', coalesce(blockchain, 'bnb')) AS blockchain),
        user_address AS "user"
    FROM wallet_status
    JOIN calendar ON kind = 'multisig'
        OR (day >= start_day AND day < coalesce(next_update_day, DATE '9999-12-31'))
    UNION ALL BY NAME
    SELECT p.blockchain, p.user, c.day, p.prime_user AS prime
    FROM prime_status_history p
    JOIN calendar c ON c.day >= p.day AND c.day < coalesce(p.next_update_day, DATE '9999-12-31')
), wallet_days AS (
    SELECT blockchain, "user", day, coalesce(max(prime), 0) AS prime_user,
        max(if(kind = 'stake' AND staked_amount > 0, 1, 0)) AS vault_staker,
        max(if(kind = 'multisig', 1, 0)) AS safe_multisig,
        first({flag: emode_flag, id: pool_id} ORDER BY block_number DESC NULLS LAST,
              pool_id DESC NULLS LAST, emode_flag DESC NULLS LAST) FILTER (kind = 'emode') AS emode
    FROM status_days
    GROUP BY ALL
)
SELECT * EXCLUDE (emode), coalesce(emode.flag, 0) AS emode_user,
    coalesce(emode.id, 0) AS emode_group
FROM wallet_days
WHERE [prime_user, vault_staker, safe_multisig, emode_user, emode_group] <> [0, 0, 0, 0, 0]
