-- uses: market_rates
WITH observed AS (
    SELECT * FROM market_rates WHERE borrow_apr IS NOT NULL AND utilization BETWEEN 0 AND 1
), lines AS (
    SELECT blockchain, vtoken_address,
        covar_pop(borrow_apr, utilization) / var_pop(utilization) AS slope,
        avg(borrow_apr) - slope * avg(utilization) AS base_rate
    FROM observed
    GROUP BY blockchain, vtoken_address
    HAVING count(*) >= 10 AND max(utilization) - min(utilization) >= 0.0001
)
SELECT blockchain, vtoken_address, count(*) AS observations, base_rate, slope,
    sqrt(avg((borrow_apr - base_rate - slope * utilization) ** 2)) AS rmse
FROM observed
LEFT JOIN lines USING (blockchain, vtoken_address)
GROUP BY ALL
