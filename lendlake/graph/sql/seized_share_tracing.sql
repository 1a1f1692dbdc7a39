-- uses: wallet_transfers
WITH RECURSIVE arrivals(blockchain, vtoken_address, "user", arrived, seized) AS (
    SELECT t.blockchain, t.vtoken_address, to_address, block_time, true
    FROM wallet_transfers t
    SEMI JOIN liquidations l
        ON l.blockchain = t.blockchain AND l.evt_tx_hash = t.tx_hash AND l.borrower = t.from_address
    UNION
    SELECT t.blockchain, t.vtoken_address, to_address, block_time, false
    FROM arrivals a
    JOIN wallet_transfers t ON t.blockchain = a.blockchain AND t.vtoken_address = a.vtoken_address
        AND t.from_address = a.user AND t.block_time > a.arrived
)
SELECT blockchain, vtoken_address, "user", min(arrived) AS reached_at, bool_or(seized) AS direct
FROM arrivals
GROUP BY ALL
