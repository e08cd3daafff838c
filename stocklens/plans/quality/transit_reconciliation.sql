-- uses: coded_order_lines, coded_quants
WITH sent AS (
    SELECT product_code, branch_code, coalesce(sum(ordered_quantity), 0) AS shipped
    FROM coded_order_lines
    WHERE order_type = 'transfer' AND order_status = 'shipped'
    GROUP BY ALL
), counted AS (
    SELECT product_code, branch_code, coalesce(sum(quantity), 0) AS in_quants
    FROM coded_quants
    WHERE is_transit_to
    GROUP BY ALL
)
SELECT product_code, branch_code, shipped::DOUBLE AS shipped_quantity, in_quants::DOUBLE AS transit_quantity,
       (coalesce(shipped, 0) - coalesce(in_quants, 0))::DOUBLE AS difference,
       CASE WHEN in_quants IS NULL THEN 'transfers_only' WHEN shipped IS NULL THEN 'quants_only' ELSE 'differs' END
           AS finding
FROM sent FULL JOIN counted USING (product_code, branch_code)
WHERE difference <> 0 AND product_code IS NOT NULL AND branch_code IS NOT NULL
