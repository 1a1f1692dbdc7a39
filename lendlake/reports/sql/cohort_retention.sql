-- uses: lending_actions
WITH visits AS (
    SELECT DISTINCT blockchain, "user", date_trunc('week', evt_block_time)::DATE AS week
    FROM lending_actions
), member_weeks AS (
    SELECT blockchain, "user", min(week) AS cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM visits) - min(week)) // 7))::INT
            AS week_no
    FROM visits
    GROUP BY blockchain, "user"
)
SELECT m.blockchain, cohort_week, week_no, count(*) AS cohort_size, count(v.week) AS active_users,
    count(v.week) / count(*) AS retention
FROM member_weeks m
LEFT JOIN visits v ON v.blockchain = m.blockchain AND v.user = m.user
    AND v.week = cohort_week + 7 * week_no
GROUP BY ALL
