WITH paused AS (
    SELECT *, evt_block_time - lag(evt_block_time) OVER chain > INTERVAL 10 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM liquidations)
    WINDOW chain AS (PARTITION BY blockchain ORDER BY evt_block_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY blockchain ORDER BY evt_block_time)
        AS pauses
    FROM paused
)
SELECT blockchain, min(evt_block_time) AS started_at, max(evt_block_time) AS ended_at,
    count(*) AS liquidation_count, count(DISTINCT borrower) AS borrowers,
    count(DISTINCT vtoken_address) AS market_count, sum(repay_amount_usd) AS repay_amount_usd
FROM numbered
GROUP BY blockchain, pauses
HAVING count(*) >= 3
