-- uses: coded_quants
SELECT quant_id, branch_code,
       row_number() OVER (PARTITION BY branch_code ORDER BY sha256('2025-09-01:' || quant_id), quant_id) AS draw_number,
       count(*) OVER (PARTITION BY branch_code) AS eligible_quants,
       location_id, product_id, quantity::DOUBLE AS quantity
FROM coded_quants
WHERE quantity <> 0 AND location_usage = 'internal' AND branch_code IS NOT NULL
QUALIFY draw_number <= (eligible_quants + 49) // 50
