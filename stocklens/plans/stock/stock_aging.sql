-- uses: coded_quants, product_facts
WITH aged AS (
    SELECT *, DATE '2025-09-01' - in_date::DATE AS age
    FROM coded_quants LEFT JOIN product_facts USING (product_code)
    WHERE quantity > 0 AND location_usage = 'internal'
)
SELECT branch_code, product_category,
       CASE WHEN age > 180 THEN 'over_180' WHEN age > 90 THEN 'up_to_180' WHEN age > 60 THEN 'up_to_90'
            WHEN age > 30 THEN 'up_to_60' WHEN age <= 30 THEN 'up_to_30' ELSE 'unknown'
       END AS age_band,
       count(*) AS quant_count, sum(aged.quantity)::DOUBLE AS quantity,
       coalesce(sum(aged.quantity::DECIMAL(38, 4) * unit_cost), 0)::DOUBLE AS stock_value,
       count(*) - count(unit_cost) AS uncosted_quants
FROM aged
GROUP BY ALL
