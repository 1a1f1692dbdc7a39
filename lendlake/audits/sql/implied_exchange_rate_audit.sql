-- uses: lending_actions, lending_markets, exchange_rate_history
WITH exchanged AS (
    SELECT blockchain, vtoken_address, evt_block_time::DATE AS day, decimals, count(*) AS exchanges,
        sum(amount::DOUBLE / 10 ** decimals) / sum(amount_vtoken::DOUBLE / 1e8) AS implied_rate
    FROM lending_actions JOIN lending_markets USING (blockchain, vtoken_address)
    WHERE amount_vtoken > 0
    GROUP BY ALL
)
SELECT blockchain, vtoken_address, day, exchanges, implied_rate,
    exchange_rate_raw / 10 ** (decimals + 10) AS exchange_rate,
    if(exchange_rate > 0, implied_rate / exchange_rate - 1, NULL) AS deviation
FROM exchanged ASOF LEFT JOIN exchange_rate_history USING (blockchain, vtoken_address, day)
