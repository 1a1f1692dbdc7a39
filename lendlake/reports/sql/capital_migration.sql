-- uses: lending_actions
WITH followed AS (
    SELECT r.*, (
        SELECT s FROM lending_actions s
        WHERE s.action = 'supply' AND s.user = r.user AND s.evt_block_time > r.evt_block_time
            AND s.evt_block_time <= r.evt_block_time + INTERVAL 1 HOUR
        ORDER BY s.evt_block_time, s.blockchain, s.vtoken_address LIMIT 1) AS supply
    FROM (SELECT DISTINCT * FROM lending_actions WHERE action = 'redeem') r
)
SELECT blockchain AS from_blockchain, vtoken_address AS from_vtoken_address,
    supply.blockchain AS to_blockchain, supply.vtoken_address AS to_vtoken_address,
    count(*) AS moves, count(DISTINCT "user") AS users,
    avg(epoch(supply.evt_block_time - evt_block_time)) AS mean_gap_seconds
FROM followed
WHERE supply.blockchain <> blockchain OR supply.vtoken_address <> vtoken_address
GROUP BY ALL
