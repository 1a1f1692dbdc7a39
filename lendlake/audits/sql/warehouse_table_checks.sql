-- uses: daily_market_info, daily_market_stats, all_user_transactions, daily_user_stats
WITH counts AS (
    SELECT 'daily_market_info' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT (blockchain, vtoken_address, day)) AS repeated_key,
        count(*) - count(day) AS never_priced,
        count(day) - count(*) FILTER (price > 0) AS no_price,
        count(day) - count(*) FILTER (exchange_rate > 0) AS no_exchange_rate,
        count(*) FILTER (reserve_factor < 0 OR reserve_factor > 1) AS reserve_factor_out_of_range
    FROM daily_market_info
    UNION ALL BY NAME
    SELECT 'daily_market_stats' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT (blockchain, vtoken_address, day)) AS repeated_key,
        count(*) FILTER (token_supply < 0) AS negative_supply,
        count(*) FILTER (token_borrows > token_supply) AS debt_above_supply
    FROM daily_market_stats
    UNION ALL BY NAME
    SELECT 'all_user_transactions' AS table_name, count(*) AS row_count,
        count(*) - count(vtoken) AS no_market_information, count(vtoken) - count(price) AS no_price
    FROM all_user_transactions
    UNION ALL BY NAME
    SELECT 'daily_user_stats' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT (blockchain, vtoken_address, "user", day)) AS repeated_key,
        count(*) FILTER (supply_balance < 0) AS negative_balance,
        count(*) - count(supply_balance_usd) AS unvalued_balance
    FROM daily_user_stats
)
SELECT table_name, rule, failing_rows, row_count
FROM counts UNPIVOT (failing_rows FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_count))))
