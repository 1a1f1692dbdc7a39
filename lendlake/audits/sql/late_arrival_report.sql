WITH arrivals AS (
    SELECT source, happened::DATE AS day,
        greatest(ingested_at::DATE - day + if(hour(ingested_at) < 3, 0, 1), 0) AS lag,
        floor(date_diff('microsecond', happened, ingested_at) / 1e6)::BIGINT AS delay
    FROM (
        SELECT 'user_events' AS source, evt_block_time AS happened, ingested_at FROM user_events
        UNION ALL
        SELECT 'accruals', evt_block_time, ingested_at FROM accruals
        UNION ALL
        SELECT 'token_transfers', block_time, ingested_at FROM token_transfers
    )
)
SELECT source, day, count(*) AS row_count, count(*) FILTER (lag > 2) AS missed_rows,
    max(lag)::INT AS lookback_needed,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_seconds
FROM arrivals
GROUP BY ALL
