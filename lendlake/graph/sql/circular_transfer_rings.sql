-- uses: wallet_transfers
WITH RECURSIVE paths(blockchain, vtoken_address, origin, "user") AS (
    SELECT blockchain, vtoken_address, from_address, to_address FROM wallet_transfers
    UNION
    SELECT p.blockchain, p.vtoken_address, p.origin, t.to_address
    FROM paths p
    JOIN wallet_transfers t ON t.blockchain = p.blockchain AND t.vtoken_address = p.vtoken_address
        AND t.from_address = p.user
), members AS (
    SELECT blockchain, vtoken_address, "user", min(origin) AS ring_id, count(*) AS ring_size
    FROM (
        SELECT * FROM paths INTERSECT SELECT blockchain, vtoken_address, "user", origin FROM paths
    )
    GROUP BY ALL
)
SELECT t.blockchain, t.vtoken_address, s.ring_id, s.ring_size, count(*) AS transfer_count,
    sum(amount) AS shares_moved
FROM wallet_transfers t
JOIN members s USING (blockchain, vtoken_address)
JOIN members r USING (blockchain, vtoken_address, ring_id)
WHERE s.user = t.from_address AND r.user = t.to_address
GROUP BY ALL
