-- uses: calendar
SELECT DISTINCT ON (borrower, contract_address, day)
    borrower AS "user", contract_address AS vtoken_address, day,
    coalesce(if(day = fee_day, COLUMNS('^(interest|reserve|liquidation)_.*'), 0), 0) AS "daily_\0",
    coalesce(COLUMNS('^cum_.*'), 0) AS "\0"
FROM borrower_fees
JOIN calendar ON day >= fee_day AND day < coalesce(next_update_day, DATE '9999-12-31')
ORDER BY fee_day DESC
