-- uses: transfer_legs
SELECT blockchain, vtoken_address, "user", evt_block_time::DATE AS day,
    sum(if(action = 'transfer in', amount_vtoken, -amount_vtoken)) AS net
FROM transfer_legs
GROUP BY ALL
