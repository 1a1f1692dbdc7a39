-- uses: reporting_period, lending_markets, repaired_daily_prices
WITH candidates AS (
    SELECT m.blockchain, m.vtoken_address, p.price_time::DATE AS day, p.price,
        CASE
            WHEN p.feed = 'main' AND p.blockchain = m.blockchain
                AND p.contract_address = m.underlying_token_address THEN 1
            WHEN p.feed = 'main' AND m.symbol = 'wMIRUSD' AND p.blockchain = 'arbitrum'
                AND p.contract_address = '0x7302731159ed0517bbc401e03e5fd379a88a4fc8' THEN 2
            WHEN p.feed = 'main' AND p.blockchain IS NULL AND p.symbol = MAP {
                'xOrlBTC': 'BTC', 'orlBTC': 'BTC', 'zTavETH': 'ETH', 'wKelETH': 'ETH'
                }[m.symbol] THEN 2
            WHEN p.feed = 'extra' AND p.contract_address = m.underlying_token_address
                AND p.contract_address <> '0x831580d1df40334e8bbfca7970be1cc1e7efd3e6'
                AND p.price_time::DATE < (SELECT as_of FROM reporting_period) THEN 3
            WHEN p.feed = 'last_resort' AND m.symbol = 'xOrlBTC'
                AND p.blockchain IS NULL AND p.symbol = 'BTC' THEN 4
        END AS preference
    FROM lending_markets m
    JOIN repaired_daily_prices p ON p.price_time::DATE >= m.deployment_date
)
SELECT blockchain, vtoken_address, day, price,
    if(price IS NULL, NULL, ['native', 'proxy', 'extra', 'last_resort'][preference]) AS price_source
FROM candidates
WHERE preference IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY blockchain, vtoken_address, day ORDER BY price IS NULL, preference, price DESC) = 1
