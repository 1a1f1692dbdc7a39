-- uses: daily_market_stats
SELECT *, if(usd_supply > 0, usd_borrows / usd_supply, NULL) AS utilization
FROM (
    SELECT day, level, if(level = 'protocol', NULL, blockchain) AS blockchain,
        if(level = 'pool', pool, NULL) AS pool, count(*) AS market_count,
        coalesce(sum(COLUMNS('^usd_(supply|borrows)$|_revenue$')), 0)
    FROM (SELECT *, unnest(['pool', 'chain', 'protocol']) AS level FROM daily_market_stats)
    GROUP BY 1, 2, 3, 4
)
