-- uses: share_supply_history, daily_share_flows
WITH changes AS (
    SELECT blockchain, vtoken_address, day, coalesce(sum(net_daily), 0) AS issued,
        coalesce(sum(net), 0) AS held
    FROM (SELECT * FROM share_supply_history UNION ALL BY NAME SELECT * FROM daily_share_flows)
    SEMI JOIN lending_markets USING (blockchain, vtoken_address)
    GROUP BY ALL
)
SELECT blockchain, vtoken_address, day, sum(issued) OVER market AS issued_shares,
    sum(held) OVER market AS held_shares, sum(issued - held) OVER market AS difference,
    issued - held AS new_difference
FROM changes
WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
