-- uses: key_spine, product_attributes, on_hand_stock, open_purchase_quantity, staging_stock, in_transit_stock
-- uses: sales_velocity, last_purchase_date, last_sale_date, last_transfer_date
SELECT branch_code, product_code, product_name, product_category, sub_category AS product_sub_category,
       ifnull(physical_stock, 0) AS physical_stock_quantity,
       ifnull(sales_stock, 0) AS sale_stock_quantity,
       ifnull(staging_stock.staging_quantity, 0) AS staging_quantity,
       ifnull(transit_quantity, 0) AS in_transit_quantity,
       ifnull(purchase_quantity_po, 0) AS purhase_order_quantity,
       ifnull(COLUMNS('avg_day_(\d+)'), 0) AS 'average_sale_\1day_quantity',
       last_po_date AS last_purchase_order_date,
       last_so_date AS last_sale_order_date,
       last_to_date AS last_transfer_order_date
FROM key_spine
LEFT JOIN product_attributes USING (product_code)
LEFT JOIN on_hand_stock USING (product_code, branch_code)
LEFT JOIN staging_stock USING (product_code, branch_code)
LEFT JOIN in_transit_stock USING (product_code, branch_code)
LEFT JOIN open_purchase_quantity USING (product_code, branch_code)
LEFT JOIN sales_velocity USING (product_code, branch_code)
LEFT JOIN last_purchase_date USING (product_code, branch_code)
LEFT JOIN last_sale_date USING (product_code, branch_code)
LEFT JOIN last_transfer_date USING (product_code, branch_code)
