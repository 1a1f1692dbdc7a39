-- uses: daily_holders
WITH ranked AS (
    SELECT *, count(*) OVER market AS n, sum(share_balance) OVER market AS total,
        row_number() OVER (market ORDER BY share_balance, "user") AS i,
        sum(share_balance) OVER (market ORDER BY share_balance DESC, "user" DESC) AS from_top,
        share_balance::DOUBLE / total::DOUBLE AS fraction
    FROM daily_holders
    WHERE day = last_day(day) AND day >= (SELECT first_day FROM reporting_period)
    WINDOW market AS (PARTITION BY blockchain, vtoken_address, day)
)
SELECT blockchain, vtoken_address, day, n AS holders, total AS total_shares,
    sum(fraction) FILTER (i > n - 10) AS top10_share, sum(fraction ** 2) AS hhi,
    sum((2 * i - n - 1) * fraction / n) AS gini,
    min(n - i + 1) FILTER (from_top > total - from_top) AS majority_holders
FROM ranked
GROUP BY ALL
