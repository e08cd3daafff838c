-- uses: keyed_stock, recent_sales, coded_quants
WITH ordered AS (
    SELECT product_code, branch_code, sum(purchase_quantity_po) AS on_order FROM open_purchases GROUP BY ALL
), travelling AS (
    SELECT product_code, branch_code, sum(quantity) AS on_the_way FROM coded_quants WHERE in_transit GROUP BY ALL
), sides AS (
    SELECT product_code, branch_code, coalesce(sales_stock, 0) AS stock,
           coalesce(on_order, 0) + coalesce(on_the_way, 0) AS inbound, greatest(sold_60d, 0) AS demand
    FROM keyed_stock
    FULL JOIN recent_sales USING (product_code, branch_code)
    FULL JOIN ordered USING (product_code, branch_code)
    FULL JOIN travelling USING (product_code, branch_code)
)
SELECT product_code, branch_code, stock::DOUBLE AS sales_stock, inbound::DOUBLE AS inbound_quantity,
       demand::DOUBLE AS demand_60d, (stock + inbound - demand)::DOUBLE AS gap_quantity,
       CASE WHEN gap_quantity < 0 THEN 'short' WHEN stock >= demand THEN 'covered' ELSE 'covered_by_inbound' END
           AS verdict
FROM sides
WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
