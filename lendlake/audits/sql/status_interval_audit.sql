WITH intervals AS (
    SELECT *, coalesce(end_day, DATE 'infinity') AS until FROM (
        SELECT 'fees' AS source, borrower AS "user", contract_address AS scope,
            fee_day AS start_day, next_update_day AS end_day
        FROM borrower_fees
        UNION
        SELECT kind, user_address, if(kind = 'emode', 'bnb', coalesce(blockchain, 'bnb')),
            start_day, next_update_day
        FROM wallet_status
        WHERE kind IN ('stake', 'emode') AND start_day IS NOT NULL
    )
), compared AS (
    SELECT i.*, (
        SELECT max(e.until) FROM intervals e
        WHERE e.source = i.source AND e.user = i.user AND e.scope = i.scope
            AND e.until > e.start_day AND (e.start_day, e.until) < (i.start_day, i.until)
    ) AS covered_until
    FROM intervals i
)
SELECT source, "user", scope, start_day, end_day,
    CASE WHEN until <= start_day THEN 'empty'
         WHEN start_day < covered_until THEN 'overlap'
         WHEN start_day > covered_until THEN 'gap' END AS issue
FROM compared
WHERE issue IS NOT NULL
