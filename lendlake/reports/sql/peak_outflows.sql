-- uses: lending_actions
WITH flows AS (
    SELECT * FROM lending_actions WHERE action IN ('supply', 'redeem')
), windows AS (
    SELECT blockchain, vtoken_address, window_end,
        sum(if(action = 'redeem', amount, -amount)) AS net_outflow,
        sum(if(action = 'redeem', amount, 0)) AS redeemed,
        count(DISTINCT if(action = 'redeem', "user", NULL)) AS redeemers
    FROM (SELECT DISTINCT blockchain, vtoken_address, evt_block_time AS window_end FROM flows)
    JOIN flows USING (blockchain, vtoken_address)
    WHERE evt_block_time > window_end - INTERVAL 24 HOURS AND evt_block_time <= window_end
    GROUP BY ALL
)
SELECT DISTINCT ON (blockchain, vtoken_address) * FROM windows ORDER BY net_outflow DESC, window_end
