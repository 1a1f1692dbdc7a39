-- uses: calendar, daily_market_info, user_running_state, user_debt_history
WITH position_days AS (
    SELECT blockchain, vtoken_address, "user", day
    FROM (
        SELECT blockchain, vtoken_address, "user", min(day) AS opened
        FROM ledger_entries WHERE pool IS NOT NULL GROUP BY ALL
    )
    JOIN calendar ON day >= opened
)
SELECT p.*, total_supply, total_borrow,
    share_balance::VARCHAR::DOUBLE * exchange_rate AS supply_balance,
    round(supply_balance * price, 3) AS supply_balance_usd,
    account_borrows::VARCHAR::DOUBLE / 10 ** underlying_token_decimals AS borrow_balance,
    round(borrow_balance * price, 3) AS borrow_balance_usd
FROM position_days p
ASOF LEFT JOIN user_running_state USING (blockchain, vtoken_address, "user", day)
ASOF LEFT JOIN user_debt_history USING (blockchain, vtoken_address, "user", day)
LEFT JOIN daily_market_info USING (blockchain, vtoken_address, day)
