-- uses: daily_market_stats
SELECT row_number() OVER (
        ORDER BY blockchain, day DESC, usd_supply DESC NULLS LAST, vtoken_address) AS row_no,
    blockchain, day, vtoken_address, vtoken, pool, usd_supply, usd_borrows, usd_liquidity,
    reserve_revenue, liquidation_revenue
FROM daily_market_stats
