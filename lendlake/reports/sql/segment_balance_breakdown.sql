-- uses: daily_user_stats
SELECT day, prime_user, vault_staker, safe_multisig, emode_user, count(DISTINCT "user") AS users,
    count(DISTINCT "user") FILTER (active = 1) AS active_users, count(*) AS positions,
    coalesce(sum(supply_balance_usd), 0) AS supply_usd,
    coalesce(sum(borrow_balance_usd), 0) AS borrow_usd,
    coalesce(sum(daily_interest_paid_usd), 0) AS interest_paid_usd
FROM daily_user_stats
GROUP BY day, CUBE (prime_user, vault_staker, safe_multisig, emode_user)
