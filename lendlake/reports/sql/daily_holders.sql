-- uses: calendar, daily_share_flows
SELECT blockchain, vtoken_address, c.day, "user", sum(net) AS share_balance
FROM daily_share_flows f
JOIN calendar c ON c.day >= f.day
GROUP BY ALL
HAVING sum(net) > 0
