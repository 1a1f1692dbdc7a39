-- Unpriced days with the same number of priced days before them form one run.
-- uses: market_prices, lending_actions
WITH days AS (
    SELECT *,
        count(price) OVER (PARTITION BY blockchain, vtoken_address ORDER BY day) AS priced_before
    FROM (
        SELECT blockchain, vtoken_address, unnest(generate_series(
            deployment_date, (SELECT as_of FROM reporting_period), INTERVAL 1 DAY))::DATE AS day
        FROM lending_markets
    )
    LEFT JOIN market_prices USING (blockchain, vtoken_address, day)
)
SELECT blockchain, vtoken_address, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day)::INT AS gap_days, count(action) AS actions, count(DISTINCT a.user) AS users
FROM days
LEFT JOIN (SELECT *, evt_block_time::DATE AS day FROM lending_actions) a
    USING (blockchain, vtoken_address, day)
WHERE price IS NULL
GROUP BY blockchain, vtoken_address, priced_before
