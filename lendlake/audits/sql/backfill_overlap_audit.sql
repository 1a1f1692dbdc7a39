-- uses: raw_log_backfill, counted_events
SELECT vtoken_address, event_name, count(*) AS backfilled_logs,
    count(*) FILTER (doubled) AS doubled_logs, sum(if(doubled, amount, 0)) AS doubled_amount,
    sum(if(doubled, shares, 0)) AS doubled_shares,
    min(evt_block_time) FILTER (doubled) AS first_doubled_at
FROM (
    SELECT DISTINCT *, EXISTS (
        SELECT 1 FROM counted_events e
        WHERE e.blockchain = 'bnb' AND e.evt_tx_hash = b.tx_hash AND e.evt_index = b.log_index
    ) AS doubled
    FROM raw_log_backfill b
)
GROUP BY ALL
