-- uses: positive_ticks
SELECT blockchain, contract_address, day, len(p) AS price_count,
    sqrt(list_sum([ln(p[i + 1] / p[i]) ** 2 FOR i IN range(1, len(p))])) AS volatility,
    list_max([1 - p[i] / list_max(p[1:i]) FOR i IN range(1, len(p) + 1)]) AS max_drawdown
FROM (
    SELECT blockchain, contract_address, price_time::DATE AS day,
        list(price ORDER BY price_time) AS p
    FROM positive_ticks
    GROUP BY ALL
)
WHERE len(p) >= 2
