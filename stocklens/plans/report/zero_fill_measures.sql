-- uses: key_spine, product_attributes, on_hand_stock, open_purchase_quantity, staging_stock, in_transit_stock
-- uses: sales_velocity, aged_lines
WITH youngest AS (
    SELECT product_code, branch_code, min(age) AS age
    FROM aged_lines
    WHERE age >= 1 AND quantity_invoiced IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, branch_code,
       ifnull(physical_stock, 0) AS physical_stock_quantity,
       ifnull(sales_stock, 0) AS sale_stock_quantity,
       ifnull(staging_stock.staging_quantity, 0) AS staging_quantity,
       ifnull(transit_quantity, 0) AS in_transit_quantity,
       ifnull(purchase_quantity_po, 0) AS purhase_order_quantity,
       ifnull(COLUMNS('avg_day_(\d+)'), 0) AS 'average_sale_\1day_quantity',
       ifnull(array_to_string(
           [if(physical_stock IS NULL, 'physical_stock_quantity', NULL),
            if(sales_stock IS NULL, 'sale_stock_quantity', NULL),
            if(staging_stock.staging_quantity IS NULL, 'staging_quantity', NULL),
            if(transit_quantity IS NULL, 'in_transit_quantity', NULL),
            if(purchase_quantity_po IS NULL, 'purhase_order_quantity', NULL)]
           || [format('average_sale_{}day_quantity', n) FOR n IN [7, 14, 30, 60, 90, 180] IF age IS NULL OR age > n],
           ','), '') AS zero_filled
FROM key_spine
LEFT JOIN product_attributes USING (product_code)
LEFT JOIN on_hand_stock USING (product_code, branch_code)
LEFT JOIN staging_stock USING (product_code, branch_code)
LEFT JOIN in_transit_stock USING (product_code, branch_code)
LEFT JOIN open_purchase_quantity USING (product_code, branch_code)
LEFT JOIN sales_velocity USING (product_code, branch_code)
LEFT JOIN youngest USING (product_code, branch_code)
