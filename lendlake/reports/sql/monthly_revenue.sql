-- uses: daily_market_stats
WITH months AS (
    SELECT blockchain, vtoken_address, date_trunc('month', day)::DATE AS month,
        count(*) AS priced_days, sum(reserve_revenue) AS reserve_revenue,
        sum(liquidation_revenue) AS liquidation_revenue,
        sum(reserve_revenue + liquidation_revenue) AS total_revenue
    FROM daily_market_stats
    GROUP BY ALL
)
SELECT m.*,
    m.total_revenue / nullif(sum(m.total_revenue) OVER (PARTITION BY m.month), 0) AS revenue_share,
    p.total_revenue AS previous_revenue
FROM months m
LEFT JOIN months p ON p.blockchain = m.blockchain AND p.vtoken_address = m.vtoken_address
    AND p.month + INTERVAL 1 MONTH = m.month
