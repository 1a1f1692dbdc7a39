-- uses: counted_accruals
SELECT *, sum(interest_raw) OVER market AS interest_raw_acum,
    lead(day) OVER market AS next_update_day
FROM (
    SELECT blockchain, contract_address AS vtoken_address, evt_block_time::DATE AS day,
        avg(total_borrows::DOUBLE) AS borrows_raw, sum(interest_accumulated::DOUBLE) AS interest_raw
    FROM counted_accruals
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
