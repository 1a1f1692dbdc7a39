-- uses: user_balances
SELECT *, greatest(supply_balance_usd, 0) AS deposit, greatest(borrow_balance_usd, 0) AS debt
FROM user_balances
JOIN (SELECT DISTINCT blockchain, vtoken_address, pool, underlying_token FROM daily_market_info)
    USING (blockchain, vtoken_address)
