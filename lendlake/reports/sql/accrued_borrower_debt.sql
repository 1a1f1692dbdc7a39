-- uses: current_debt_upsert, counted_accruals
SELECT d.blockchain, d.vtoken_address, d.user, d.evt_block_time AS reported_at,
    account_borrows AS reported_debt, count(total_borrows) AS accruals_applied,
    coalesce(product(total_borrows::DOUBLE / (total_borrows - interest_accumulated)::DOUBLE), 1)
        AS growth,
    reported_debt::DOUBLE * growth AS accrued_debt
FROM current_debt_upsert d
LEFT JOIN (
    SELECT DISTINCT * FROM counted_accruals
    WHERE total_borrows > interest_accumulated AND interest_accumulated > 0
) a ON a.blockchain = d.blockchain AND a.contract_address = d.vtoken_address
    AND (a.evt_block_time, a.evt_index) > (d.evt_block_time, d.evt_index)
WHERE account_borrows > 0
GROUP BY d.blockchain, d.vtoken_address, d.user, d.evt_block_time, account_borrows
