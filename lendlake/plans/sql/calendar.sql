-- Every day up to the as-of day, from well before the first event.
-- uses: reporting_period
SELECT unnest(generate_series(first_day - 60, as_of, INTERVAL 1 DAY))::DATE AS day
FROM reporting_period
