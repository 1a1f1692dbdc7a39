-- uses: market_prices, comptroller_history, liquidation_incentive_history, seize_share_history
WITH terms AS (
    SELECT p.blockchain, p.vtoken_address, p.day, c.comptroller, s.seize_share,
        coalesce(
            (SELECT i.liquidation_mantissa FROM liquidation_incentive_history i
             WHERE m.blockchain = 'bnb' AND m.pool = 'Core' AND i.liquidation_mantissa IS NOT NULL
               AND i.blockchain = p.blockchain AND i.vtoken_address = p.vtoken_address
               AND i.day <= p.day AND p.day < coalesce(i.next_update_day, DATE '9999-12-31')
             ORDER BY i.day DESC, i.liquidation_mantissa DESC LIMIT 1),
            (SELECT i.liquidation_mantissa FROM liquidation_incentive_history i
             WHERE i.blockchain = p.blockchain AND i.comptroller = c.comptroller
               AND i.vtoken_address IS NULL
               AND i.day <= p.day AND p.day < coalesce(i.next_update_day, DATE '9999-12-31'))
        ) AS liquidation_mantissa
    FROM market_prices p
    JOIN lending_markets m USING (blockchain, vtoken_address)
    ASOF LEFT JOIN comptroller_history c USING (blockchain, vtoken_address, day)
    ASOF LEFT JOIN seize_share_history s USING (blockchain, vtoken_address, day)
)
SELECT * EXCLUDE (seize_share),
    coalesce(seize_share, round((liquidation_mantissa - 1) / 2, 6), 0) AS liquidation_seize_share
FROM terms
