-- uses: coded_order_lines
WITH delivered AS (
    SELECT product_code, branch_code, coalesce(sum(purchase_quantity_po), 0) AS reported
    FROM open_purchases
    GROUP BY ALL
), ordered AS (
    SELECT product_code, branch_code, sum(outstanding) AS awaited
    FROM coded_order_lines
    WHERE order_type = 'purchase' AND is_awaited AND outstanding > 0
    GROUP BY ALL
)
SELECT product_code, branch_code, reported::DOUBLE AS reported_quantity, awaited::DOUBLE AS awaited_quantity,
       (coalesce(reported, 0) - coalesce(awaited, 0))::DOUBLE AS difference,
       CASE WHEN awaited IS NULL THEN 'reported_only' WHEN reported IS NULL THEN 'orders_only' ELSE 'differs' END
           AS finding
FROM delivered FULL JOIN ordered USING (product_code, branch_code)
WHERE difference <> 0 AND product_code IS NOT NULL AND branch_code IS NOT NULL
