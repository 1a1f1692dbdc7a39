-- uses: daily_market_info, share_supply_history, market_accrual_history, daily_liquidations
WITH valued AS (
    SELECT m.blockchain, m.day, vtoken, m.vtoken_address, underlying_token,
        underlying_token_address, pool,
        vtoken_supply::DOUBLE * exchange_rate AS token_supply, token_supply * price AS usd_supply,
        borrows_raw / 10 ** underlying_token_decimals AS token_borrows,
        token_borrows * price AS usd_borrows,
        coalesce(if(
            a.day = m.day AND m.vtoken_address <> '0xe92992bbdf266f1315482cc3bfe10e17e0e37a37',
            interest_raw / 10 ** underlying_token_decimals * price * reserve_factor, NULL
        ), 0) AS reserve_revenue,
        coalesce(protocol_fee_usd, 0) AS liquidation_revenue
    FROM (SELECT * FROM daily_market_info WHERE day IS NOT NULL) m
    ASOF JOIN share_supply_history USING (blockchain, vtoken_address, day)
    ASOF LEFT JOIN market_accrual_history a USING (blockchain, vtoken_address, day)
    LEFT JOIN daily_liquidations USING (blockchain, vtoken_address, day)
)
SELECT *, token_supply - token_borrows AS token_liquidity,
    usd_supply - usd_borrows AS usd_liquidity,
    sum(reserve_revenue) OVER market AS reserve_revenue_acum,
    sum(liquidation_revenue) OVER market AS liquidation_revenue_acum
FROM valued
WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
