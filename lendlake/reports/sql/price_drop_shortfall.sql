-- uses: pooled_balances
WITH accounts AS (
    SELECT blockchain, pool, "user", drop_percent, sum(deposit * kept) AS collateral,
        sum(debt * kept) AS owed
    FROM (
        SELECT *, if(contains(underlying_token, 'USD'), 1, 1 - drop_percent / 100) AS kept
        FROM (SELECT *, unnest([0, 10, 25, 50]) AS drop_percent FROM pooled_balances)
        WHERE day = (SELECT as_of FROM reporting_period)
    )
    GROUP BY ALL
)
SELECT blockchain, pool, drop_percent, count(*) AS borrowers, sum(owed) AS debt_usd,
    count(*) FILTER (owed - collateral > 0.00001) AS underwater_accounts,
    sum(if(owed - collateral > 0.00001, owed - collateral, 0)) AS shortfall_usd
FROM accounts
WHERE owed > 0
GROUP BY ALL
