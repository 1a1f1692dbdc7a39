-- uses: user_daily_activity
SELECT blockchain, vtoken_address, "user", day, sum(daily_supply) OVER history AS total_supply,
    sum(daily_borrow) OVER history AS total_borrow, sum(net_shares) OVER history AS share_balance,
    lead(day) OVER history AS next_update_day
FROM user_daily_activity
WINDOW history AS (PARTITION BY blockchain, vtoken_address, "user" ORDER BY day)
