-- uses: ledger_entries, sound_minute_prices
WITH priced AS (
    SELECT e.* REPLACE (coalesce(p.price, e.price) AS price),
        e.amount::DOUBLE / 10 ** underlying_token_decimals AS amount_token,
        (SELECT s FROM wallet_status s
         WHERE s.kind = 'emode' AND e.blockchain = 'bnb' AND s.user_address = e.user
           AND s.block_number <= e.evt_block_number
           AND coalesce(e.evt_block_number < s.next_update_block, true)
         ORDER BY s.block_number DESC, s.pool_id DESC NULLS LAST, s.emode_flag DESC NULLS LAST,
            s.pool_name DESC NULLS LAST
         LIMIT 1) AS status
    FROM ledger_entries e
    LEFT JOIN sound_minute_prices p ON p.blockchain = e.blockchain
        AND p.contract_address = e.underlying_token_address
        AND p.price_time = date_trunc('minute', e.evt_block_time)
)
SELECT action, blockchain AS chain, evt_block_time, day AS evt_block_date, evt_block_number, "user",
    tx_hash, vtoken_address, vtoken, pool, underlying_token, underlying_token_address, amount_token,
    amount_token * price AS amount_usd, amount_vtoken, price, exchange_rate,
    coalesce(status.emode_flag, 0) AS emode_user, coalesce(status.pool_id, 0) AS emode_id,
    status.pool_name AS emode_label
FROM priced
