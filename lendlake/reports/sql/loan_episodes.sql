-- Events with the same number of debt-free reports before them belong to the same loan, if any.
-- uses: debt_reports
WITH counted AS (
    SELECT *, count(*) FILTER (account_borrows <= 0) OVER (
        PARTITION BY blockchain, vtoken_address, "user" ORDER BY step
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cleared
    FROM debt_reports
)
SELECT blockchain, vtoken_address, "user",
    rank() OVER (PARTITION BY blockchain, vtoken_address, "user" ORDER BY cleared)::INT AS loan_no,
    arg_min(evt_block_time, step) AS opened_at,
    any_value(evt_block_time) FILTER (account_borrows <= 0) AS closed_at,
    count(*) AS event_count, max(account_borrows) AS peak_debt,
    sum(if(event_name = 'borrow', amount, 0)) AS borrowed,
    sum(if(event_name = 'repay', amount, 0)) AS repaid
FROM counted
GROUP BY blockchain, vtoken_address, "user", cleared
HAVING max(account_borrows) > 0
