-- uses: debt_reports
SELECT e.blockchain, e.source_family, e.evt_tx_hash, e.evt_index, e.vtoken_address, e.user,
    coalesce(p.account_borrows, 0) AS previous_debt,
    e.account_borrows - previous_debt + if(e.event_name = 'repay', e.amount, -e.amount)
        AS unexplained,
    if(unexplained < 0, 'debt_too_low', 'debt_from_nothing') AS issue
FROM debt_reports e
LEFT JOIN debt_reports p ON p.blockchain = e.blockchain AND p.vtoken_address = e.vtoken_address
    AND p.user = e.user AND p.step = e.step - 1
WHERE unexplained < 0 OR (unexplained > 0 AND previous_debt = 0)
