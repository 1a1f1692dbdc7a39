-- uses: counted_events, raw_log_backfill
WITH daily AS (
    SELECT blockchain, vtoken_address, evt_block_time::DATE AS day,
        sum(coalesce(if(event_name = 'redeem', -shares, shares), 0))::DECIMAL(30, 0) AS net
    FROM (
        SELECT *, contract_address AS vtoken_address FROM counted_events
        UNION ALL BY NAME
        SELECT * FROM raw_log_backfill
    )
    WHERE event_name IN ('mint', 'mint_behalf', 'redeem')
    GROUP BY ALL
)
SELECT blockchain, vtoken_address, day, (net * 0.00000001)::DECIMAL(38, 8) AS net_daily,
    sum(net_daily) OVER market AS vtoken_supply, lead(day) OVER market AS next_update_day
FROM daily
WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
