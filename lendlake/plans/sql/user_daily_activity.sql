-- uses: ledger_entries
WITH totals AS (
    SELECT blockchain, vtoken_address, "user", day, 10 ** underlying_token_decimals AS unit,
        sum(if(action = 'supply', amount, 0)) AS supplied,
        sum(if(action = 'redeem', amount, 0)) AS redeemed,
        sum(if(action = 'borrow', amount, 0)) AS borrowed,
        sum(if(action = 'repay', amount, 0)) AS repaid,
        sum(if(action = 'transfer in', moved, 0)) AS transfer_in,
        sum(if(action = 'transfer out', moved, 0)) AS transfer_out,
        count(DISTINCT if(action LIKE 'transfer%', NULL, tx_hash)) AS num_txs
    FROM ledger_entries
    GROUP BY ALL
)
SELECT blockchain, vtoken_address, "user", day,
    coalesce(supplied::DOUBLE / unit, 0) AS daily_supply,
    coalesce(redeemed::DOUBLE / unit, 0) AS daily_redeem,
    coalesce(borrowed::DOUBLE / unit, 0) AS daily_borrow,
    coalesce(repaid::DOUBLE / unit, 0) AS daily_repay,
    coalesce((supplied - redeemed)::DOUBLE / unit, 0) AS net_daily_supply,
    coalesce((borrowed - repaid)::DOUBLE / unit, 0) AS net_daily_borrow,
    transfer_in, transfer_out, transfer_in - transfer_out AS net_shares, num_txs
FROM totals
