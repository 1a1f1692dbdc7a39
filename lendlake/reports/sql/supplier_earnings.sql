-- uses: daily_share_flows, exchange_rate_history
WITH rates AS (
    SELECT blockchain, vtoken_address, day, exchange_rate_raw / 10 ** (decimals + 10) AS rate,
        first_value(rate) OVER (PARTITION BY blockchain, vtoken_address ORDER BY day DESC) - rate
            AS rise
    FROM exchange_rate_history
    JOIN lending_markets USING (blockchain, vtoken_address)
)
SELECT blockchain, vtoken_address, "user", sum(net) AS share_balance,
    coalesce(sum(net::DOUBLE * rise), 0) AS earned_tokens,
    count(*) FILTER (net <> 0 AND rise IS NULL) AS unrated_days
FROM daily_share_flows
ASOF LEFT JOIN rates USING (blockchain, vtoken_address, day)
GROUP BY ALL
