SELECT blockchain, vtoken_address, evt_block_date AS day, count(*) AS liquidation_count,
    count(DISTINCT borrower) AS borrowers, sum(repay_amount_usd) AS repay_amount_usd,
    sum(liquidation_protocol_fee_usd) AS protocol_fee_usd
FROM liquidations
GROUP BY ALL
