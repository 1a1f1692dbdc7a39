-- uses: counted_events
WITH transactions AS (
    SELECT blockchain, contract_address AS vtoken_address,
        coalesce(if(event_name = 'mint_behalf', receiver, NULL), user_address) AS "user",
        evt_tx_hash AS tx_hash,
        len(regexp_extract_all(
            string_agg(event_name[1], '' ORDER BY evt_index, source_family), 'bm')) AS loops,
        sum(if(event_name = 'borrow', 0, amount)) AS supplied,
        sum(if(event_name = 'borrow', amount, 0)) AS borrowed
    FROM (SELECT DISTINCT * FROM counted_events)
    WHERE amount > 0 AND event_name IN ('mint', 'mint_behalf', 'borrow')
    GROUP BY ALL
)
SELECT *,
    if(supplied > borrowed, supplied::DOUBLE / (supplied - borrowed)::DOUBLE, NULL) AS leverage
FROM transactions
WHERE loops > 0
