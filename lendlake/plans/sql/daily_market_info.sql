-- uses: market_liquidation_terms, exchange_rate_history, reserve_factor_history
WITH priced AS (
    SELECT t.*, p.price, e.exchange_rate_raw, r.reserve_factor
    FROM market_liquidation_terms t
    JOIN market_prices p USING (blockchain, vtoken_address, day)
    ASOF LEFT JOIN exchange_rate_history e USING (blockchain, vtoken_address, day)
    ASOF LEFT JOIN reserve_factor_history r USING (blockchain, vtoken_address, day)
)
SELECT blockchain, coalesce(lower(pool), if(blockchain = 'base', 'core', NULL)) AS pool,
    vtoken, vtoken_address, vtoken_decimals, symbol AS underlying_token, underlying_token_address,
    decimals AS underlying_token_decimals, deployment_date, day, price,
    exchange_rate_raw / 10 ** (decimals + 10) AS exchange_rate, reserve_factor,
    coalesce(liquidation_seize_share, 0) AS liquidation_seize_share,
    comptroller, liquidation_mantissa
FROM lending_markets
LEFT JOIN priced USING (blockchain, vtoken_address)
