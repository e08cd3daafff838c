-- uses: keyed_stock, coded_quants
WITH counted AS (
    SELECT product_code, branch_code, coalesce(sum(quantity), 0) AS in_quants
    FROM coded_quants
    WHERE location_usage = 'internal' AND product_code IS NOT NULL AND branch_code IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, branch_code, physical_stock::DOUBLE AS view_quantity, in_quants::DOUBLE AS quant_quantity,
       (coalesce(physical_stock, 0) - coalesce(in_quants, 0))::DOUBLE AS difference,
       CASE WHEN in_quants IS NULL THEN 'view_only' WHEN physical_stock IS NULL THEN 'quants_only' ELSE 'differs' END
           AS finding
FROM keyed_stock FULL JOIN counted USING (product_code, branch_code)
WHERE difference <> 0
