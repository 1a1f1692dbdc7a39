-- uses: pooled_balances
SELECT blockchain, pool, "user", day, round(sum(deposit), 3) AS supply_usd,
    round(sum(debt), 3) AS borrow_usd, borrow_usd / nullif(supply_usd, 0) AS loan_to_value,
    greatest(borrow_usd - supply_usd, 0) AS shortfall_usd,
    count(*) - count(supply_balance_usd) AS unvalued_positions
FROM pooled_balances
GROUP BY blockchain, pool, "user", day
HAVING borrow_usd > 0
