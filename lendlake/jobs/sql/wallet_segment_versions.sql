-- Consecutive days with equal values have the same difference between their day and their rank.
-- uses: user_segments
SELECT blockchain, "user", min(day) AS valid_from,
    nullif(max(day), (SELECT as_of FROM reporting_period)) + 1 AS valid_to,
    prime_user, vault_staker, safe_multisig, emode_user, emode_group
FROM (
    SELECT *, day - row_number() OVER (
        PARTITION BY blockchain, "user", prime_user, vault_staker, safe_multisig, emode_user,
            emode_group
        ORDER BY day)::INT AS run
    FROM user_segments
)
GROUP BY blockchain, "user", prime_user, vault_staker, safe_multisig, emode_user, emode_group, run
