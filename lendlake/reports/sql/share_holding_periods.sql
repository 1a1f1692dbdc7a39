-- Walks through each position's days, counting the shares acquired and the shares used up.
-- uses: daily_share_flows
WITH RECURSIVE steps AS (
    SELECT *, dense_rank() OVER (ORDER BY blockchain, vtoken_address, "user") AS holder,
        row_number() OVER (PARTITION BY blockchain, vtoken_address, "user" ORDER BY day) AS step
    FROM daily_share_flows
), walk AS (
    SELECT DISTINCT holder, 0::BIGINT AS step, 0::DECIMAL(38, 8) AS acquired,
        0::DECIMAL(38, 8) AS used_before, 0::DECIMAL(38, 8) AS used
    FROM steps
    UNION ALL
    SELECT s.holder, s.step, w.acquired + greatest(s.net, 0), w.used,
        least(w.acquired, w.used - least(s.net, 0))
    FROM walk w
    JOIN steps s ON s.holder = w.holder AND s.step = w.step + 1
), days AS (
    SELECT *, max(used) OVER (PARTITION BY holder) AS used_in_all
    FROM steps JOIN walk USING (holder, step)
), pieces AS (
    SELECT l.blockchain, l.vtoken_address, l.user, l.day AS acquired_day, d.day AS disposed_day,
        least(l.acquired, d.used) - greatest(l.acquired - l.net, d.used_before) AS shares
    FROM days l
    JOIN days d ON d.holder = l.holder AND l.net > 0 AND d.net < 0
    UNION ALL
    SELECT blockchain, vtoken_address, "user", day, NULL, least(net, acquired - used_in_all)
    FROM days
)
SELECT *, (disposed_day - acquired_day)::INT AS days_held FROM pieces WHERE shares > 0
