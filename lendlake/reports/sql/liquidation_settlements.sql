-- uses: daily_market_info
WITH repaid AS (
    SELECT blockchain, evt_tx_hash, borrower, min(evt_block_date) AS day,
        sum(repay_amount_usd) AS repaid_usd, sum(liquidation_protocol_fee_usd) AS reported_fee_usd
    FROM (SELECT DISTINCT * FROM liquidations)
    GROUP BY ALL
), seizures AS (
    SELECT DISTINCT blockchain, tx_hash AS evt_tx_hash, from_address AS borrower,
        contract_address AS vtoken_address, evt_index, to_address, amount
    FROM token_transfers
    WHERE amount > 0 AND (blockchain, contract_address) IN (
        SELECT (blockchain, vtoken_address) FROM daily_market_info)
), valued AS (
    SELECT *, amount::DOUBLE * exchange_rate * price AS worth,
        worth * liquidation_seize_share / nullif(liquidation_mantissa, 0) AS fee
    FROM repaid
    LEFT JOIN seizures USING (blockchain, evt_tx_hash, borrower)
    LEFT JOIN daily_market_info USING (blockchain, vtoken_address, day)
)
SELECT blockchain, evt_tx_hash, borrower, day, repaid_usd, reported_fee_usd,
    count(amount) AS seizure_count,
    first(to_address ORDER BY amount DESC, evt_index DESC) AS liquidator,
    first(vtoken_address ORDER BY amount DESC, evt_index DESC) AS collateral_address,
    if(bool_or(worth IS NULL), NULL, sum(worth)) AS seized_usd,
    if(bool_or(fee IS NULL), NULL, sum(fee)) AS expected_fee_usd,
    if(repaid_usd > 0, seized_usd / repaid_usd, NULL) AS realized_incentive
FROM valued
GROUP BY blockchain, evt_tx_hash, borrower, day, repaid_usd, reported_fee_usd
