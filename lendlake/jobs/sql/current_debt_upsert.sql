-- uses: counted_events
SELECT DISTINCT ON (blockchain, contract_address, user_address)
    blockchain, contract_address AS vtoken_address, user_address AS "user",
    evt_block_time, evt_index, account_borrows
FROM counted_events
WHERE event_name IN ('borrow', 'repay')
ORDER BY evt_block_time DESC, evt_index DESC, account_borrows DESC NULLS LAST
