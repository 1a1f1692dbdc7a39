-- uses: counted_events, raw_log_backfill
WITH recorded AS (
    SELECT if(event_name LIKE 'mint%', 'supply', event_name) AS action, blockchain, vtoken_address,
        "user", evt_block_time, evt_block_number, tx_hash, amount,
        if(action IN ('supply', 'redeem'), shares, NULL) AS amount_vtoken,
        coalesce(action <> 'supply' AND source_family IN ('native', 'core'), false) AS collapses
    FROM (
        SELECT *, contract_address AS vtoken_address, evt_tx_hash AS tx_hash,
            coalesce(if(event_name = 'mint_behalf', receiver, NULL), user_address) AS "user"
        FROM counted_events
        UNION ALL BY NAME
        SELECT * FROM raw_log_backfill
    )
    WHERE amount > 0 AND event_name IN ('mint', 'mint_behalf', 'redeem', 'borrow', 'repay')
)
SELECT DISTINCT * EXCLUDE (collapses) FROM recorded WHERE collapses
UNION ALL
SELECT * EXCLUDE (collapses) FROM recorded WHERE NOT collapses
