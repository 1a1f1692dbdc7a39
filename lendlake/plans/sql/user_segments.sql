-- uses: segment_days
SELECT * FROM segment_days WHERE day >= (SELECT first_day FROM reporting_period)
