-- uses: daily_market_info, share_supply_history
WITH days AS (
    SELECT blockchain, vtoken_address, day, lag(day) OVER market AS previous_day,
        vtoken_supply AS s, exchange_rate AS r, price AS p, lag(vtoken_supply) OVER market AS s0,
        lag(exchange_rate) OVER market AS r0, lag(price) OVER market AS p0
    FROM daily_market_info ASOF JOIN share_supply_history USING (blockchain, vtoken_address, day)
    WHERE isfinite(price) AND isfinite(exchange_rate)
    WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
)
SELECT blockchain, vtoken_address, day, previous_day, s::DOUBLE * r * p AS usd_supply,
    (s - coalesce(s0, 0))::DOUBLE * r * p AS flow_usd,
    if(abs(r - r0) > 1e-12 * greatest(abs(r), abs(r0)), s0::DOUBLE * (r - r0) * p, 0)
        AS interest_usd,
    coalesce(s0::DOUBLE * r0 * (p - p0), 0) AS price_usd
FROM days
