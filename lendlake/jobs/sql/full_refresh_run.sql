-- uses: daily_market_info, daily_market_stats, all_user_transactions, daily_user_stats
SELECT table_name, day, count(*) AS row_count, sum(usd) AS usd_total
FROM (
    SELECT 'daily_market_info' AS table_name, day, price AS usd FROM daily_market_info
    UNION ALL
    SELECT 'daily_market_stats', day, usd_supply FROM daily_market_stats
    UNION ALL
    SELECT 'all_user_transactions', evt_block_date, amount_usd FROM all_user_transactions
    UNION ALL
    SELECT 'daily_user_stats', day, supply_balance_usd FROM daily_user_stats
)
GROUP BY ALL
