-- uses: lending_actions
WITH visits AS (
    SELECT DISTINCT blockchain, "user", evt_block_time::DATE AS visited,
        min(visited) OVER (PARTITION BY blockchain, "user") AS first_visit
    FROM lending_actions
), days AS (
    SELECT blockchain,
        unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS day
    FROM visits
    GROUP BY blockchain
)
SELECT blockchain, day,
    count(DISTINCT "user") FILTER (day - visited < 1) AS active_1d,
    count(DISTINCT "user") FILTER (day - visited < 7) AS active_7d,
    count(DISTINCT "user") FILTER (day - visited < 30) AS active_30d,
    count(DISTINCT "user") FILTER (first_visit = day) AS new_users,
    count(DISTINCT "user") AS total_users
FROM days
JOIN visits USING (blockchain)
WHERE visited <= day
GROUP BY ALL
