-- The distinct events that report a debt, numbered within their position.
-- uses: counted_events
SELECT *, contract_address AS vtoken_address, user_address AS "user",
    row_number() OVER (
        PARTITION BY blockchain, contract_address, user_address
        ORDER BY evt_block_number, evt_index, evt_tx_hash, source_family) AS step
FROM (SELECT DISTINCT * FROM counted_events)
WHERE event_name IN ('borrow', 'repay') AND account_borrows IS NOT NULL
