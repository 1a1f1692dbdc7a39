-- uses: reserve_factor_history, lending_actions
WITH paired AS (
    SELECT n.blockchain, n.vtoken_address, n.day, o.reserve_factor AS old_factor,
        n.reserve_factor AS new_factor, a.amount, a.user, a.evt_block_time::DATE - n.day AS apart
    FROM reserve_factor_history o
    JOIN reserve_factor_history n ON n.blockchain = o.blockchain
        AND n.vtoken_address = o.vtoken_address AND n.day = o.next_update_day
    LEFT JOIN lending_actions a ON a.blockchain = n.blockchain
        AND a.vtoken_address = n.vtoken_address AND a.action = 'borrow'
    WHERE abs(n.reserve_factor - o.reserve_factor) > 1e-9
)
SELECT blockchain, vtoken_address, day, old_factor, new_factor,
    sum(if(apart BETWEEN -7 AND -1, amount, 0)) AS borrowed_before,
    sum(if(apart BETWEEN 1 AND 7, amount, 0)) AS borrowed_after,
    count(DISTINCT "user") FILTER (apart BETWEEN -7 AND -1) AS borrowers_before,
    count(DISTINCT "user") FILTER (apart BETWEEN 1 AND 7) AS borrowers_after
FROM paired
GROUP BY ALL
