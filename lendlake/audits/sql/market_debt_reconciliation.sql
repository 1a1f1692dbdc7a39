-- uses: market_accrual_history, user_debt_history
SELECT a.blockchain, a.vtoken_address, a.day, borrows_raw AS market_debt,
    coalesce(sum(account_borrows), 0) AS user_debt,
    count(*) FILTER (account_borrows > 0) AS borrowers,
    if(borrows_raw > 0, user_debt::DOUBLE / borrows_raw, NULL) AS coverage
FROM market_accrual_history a
LEFT JOIN user_debt_history d ON d.blockchain = a.blockchain AND d.vtoken_address = a.vtoken_address
    AND d.day <= a.day AND a.day < coalesce(d.next_update_day, DATE '9999-12-31')
GROUP BY a.blockchain, a.vtoken_address, a.day, borrows_raw
