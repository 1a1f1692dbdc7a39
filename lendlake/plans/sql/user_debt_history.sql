-- uses: counted_events
SELECT *,
    lead(day) OVER (PARTITION BY blockchain, vtoken_address, "user" ORDER BY day) AS next_update_day
FROM (
    SELECT DISTINCT ON (blockchain, contract_address, user_address, evt_block_time::DATE)
        blockchain, contract_address AS vtoken_address, user_address AS "user",
        evt_block_time::DATE AS day, account_borrows
    FROM counted_events
    WHERE event_name IN ('borrow', 'repay')
    ORDER BY evt_block_time DESC, evt_index DESC, account_borrows DESC NULLS LAST
)
