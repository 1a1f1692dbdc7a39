-- uses: wallet_transfers
WITH RECURSIVE links(blockchain, one, other) AS (
    SELECT DISTINCT blockchain,
        unnest([from_address, to_address]), unnest([to_address, from_address])
    FROM wallet_transfers
), linked(blockchain, "user", origin) AS (
    SELECT blockchain, one, one FROM links
    UNION
    SELECT l.blockchain, l.other, r.origin
    FROM linked r
    JOIN links l ON l.blockchain = r.blockchain AND l.one = r.user AND l.other > r.origin
)
SELECT blockchain, "user", min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY blockchain, min(origin)) AS cluster_size
FROM linked
GROUP BY blockchain, "user"
