-- uses: calendar, transfer_legs
WITH spans AS (
    SELECT blockchain, vtoken_address, "user", evt_block_time AS since,
        sum(if(action = 'transfer in', amount_vtoken, -amount_vtoken)) OVER history AS balance,
        lead(evt_block_time) OVER history AS until
    FROM transfer_legs
    WINDOW history AS (PARTITION BY blockchain, vtoken_address, "user" ORDER BY evt_block_time)
), months AS (
    SELECT DISTINCT date_trunc('month', day)::TIMESTAMP AS opens, opens + INTERVAL 1 MONTH AS closes
    FROM calendar
    WHERE day >= (SELECT first_day FROM reporting_period)
), means AS (
    SELECT blockchain, vtoken_address, "user", opens::DATE AS month,
        sum(balance::DOUBLE * date_diff('microsecond', greatest(since, opens), least(until, closes))
            / date_diff('microsecond', opens, closes)) AS mean_shares
    FROM spans
    JOIN months ON greatest(since, opens) < least(until, closes)
    WHERE balance > 0
    GROUP BY ALL
)
SELECT *, mean_shares / sum(mean_shares) OVER (PARTITION BY blockchain, vtoken_address, month)
    AS market_fraction
FROM means
