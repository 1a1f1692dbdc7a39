-- uses: daily_market_stats
SELECT s.blockchain, s.vtoken_address, s.day,
    if(token_supply > 0, token_borrows / token_supply, NULL) AS utilization,
    if(a.borrows_raw > 0, 365 * a.interest_raw / a.borrows_raw, NULL) AS borrow_apr,
    borrow_apr * utilization * (1 - reserve_factor) AS supply_apr,
    (SELECT if(sum(w.borrows_raw) > 0, 365 * sum(w.interest_raw) / sum(w.borrows_raw), NULL)
     FROM market_accrual_history w
     WHERE w.blockchain = s.blockchain AND w.vtoken_address = s.vtoken_address
        AND w.day BETWEEN s.day - 6 AND s.day) AS borrow_apr_7d
FROM daily_market_stats s
JOIN daily_market_info USING (blockchain, vtoken_address, day)
LEFT JOIN market_accrual_history a USING (blockchain, vtoken_address, day)
