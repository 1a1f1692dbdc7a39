-- uses: pooled_balances
WITH today AS (
    SELECT *, deposit / sum(deposit) OVER (PARTITION BY blockchain, pool, "user") AS part
    FROM pooled_balances
    WHERE day = (SELECT as_of FROM reporting_period)
)
SELECT d.blockchain, d.vtoken_address AS debt_address, c.vtoken_address AS collateral_address,
    count(DISTINCT d.user) AS borrowers, sum(d.debt * coalesce(c.part, 1)) AS debt_usd
FROM today d
LEFT JOIN today c
    ON c.blockchain = d.blockchain AND c.pool = d.pool AND c.user = d.user AND c.deposit > 0
WHERE d.debt > 0
GROUP BY ALL
