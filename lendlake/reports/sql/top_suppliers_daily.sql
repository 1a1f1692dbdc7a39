-- uses: daily_holders
SELECT blockchain, vtoken_address, day,
    row_number() OVER (
        PARTITION BY blockchain, vtoken_address, day ORDER BY share_balance DESC, "user"
    )::INT AS place,
    "user", share_balance
FROM daily_holders
QUALIFY place <= 10
