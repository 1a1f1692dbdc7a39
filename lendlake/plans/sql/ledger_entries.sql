-- uses: lending_actions, transfer_legs, daily_market_info
SELECT *
FROM (
    SELECT *, evt_block_time::DATE AS day FROM (
        SELECT * REPLACE (amount_vtoken::DOUBLE AS amount_vtoken) FROM lending_actions
        UNION ALL BY NAME
        SELECT * REPLACE (amount_vtoken::DOUBLE AS amount_vtoken), l.amount_vtoken AS moved
        FROM transfer_legs l
    )
)
LEFT JOIN daily_market_info USING (blockchain, vtoken_address, day)
