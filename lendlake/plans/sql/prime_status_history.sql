SELECT *, lead(day) OVER (PARTITION BY blockchain, "user" ORDER BY day) AS next_update_day
FROM (
    SELECT coalesce(blockchain, 'bnb') AS blockchain, user_address AS "user",
        evt_block_time::DATE AS day,
        first((kind = 'prime_grant')::INT
              ORDER BY evt_block_time DESC, evt_index DESC NULLS LAST, kind) AS prime_user
    FROM wallet_status
    WHERE kind IN ('prime_grant', 'prime_revoke') AND evt_block_time IS NOT NULL
    GROUP BY ALL
)
