-- uses: user_balances, user_fees, segment_days
SELECT b.user, b.day, b.blockchain, b.vtoken_address, vtoken, underlying_token,
    underlying_token_address, pool, num_txs, daily_supply, daily_redeem, daily_borrow, daily_repay,
    net_daily_supply, net_daily_borrow, net_shares::DOUBLE * exchange_rate AS net_daily_flow,
    total_supply, total_borrow, supply_balance, supply_balance_usd, borrow_balance,
    borrow_balance_usd,
    coalesce(COLUMNS('.*_interest_paid.*'), 0) AS "\0",
    coalesce(COLUMNS('.*_reserve_fee_usd'), 0) AS "\0",
    coalesce(COLUMNS('.*_liquidation_fee_usd'), 0) AS "\0",
    if(greatest(daily_supply, daily_redeem, daily_repay) > 0, 1, 0) AS active,
    if(COLUMNS('^daily_(supply|redeem|borrow|repay)$') > 0, 1, 0) AS "active_\1",
    coalesce(COLUMNS('prime_user|vault_staker|safe_multisig|emode_.*'), 0) AS "\0"
FROM user_balances b
LEFT JOIN daily_market_info USING (blockchain, vtoken_address, day)
LEFT JOIN user_daily_activity USING (blockchain, vtoken_address, "user", day)
LEFT JOIN user_fees USING (vtoken_address, "user", day)
LEFT JOIN segment_days USING (blockchain, "user", day)
WHERE supply_balance_usd > 0 OR borrow_balance_usd > 0 OR active = 1
