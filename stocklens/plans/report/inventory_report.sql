-- uses: stock_position
SELECT *,
       (day(last_purchase_order_date) - day(last_sale_order_date))::INT AS lead_time_so_po_in_day,
       coalesce((-lead_time_so_po_in_day)::VARCHAR, 'no po') AS lead_time_po_so_in_day,
       'old stock' AS stock_condition,
       if(average_sale_60day_quantity > 0, 'sales', 'no sales') AS sale_condition,
       physical_stock_quantity / nullif(average_sale_60day_quantity, 0) AS day_of_inventory,
       sale_stock_quantity / nullif(average_sale_60day_quantity, 0) AS day_of_supply,
       coalesce(day_of_supply, 9999999) AS day_of_supply_with_overflow,
       row_number() OVER (
           ORDER BY branch_code NULLS LAST, product_code, physical_stock_quantity, sale_stock_quantity,
                    purhase_order_quantity, product_name NULLS LAST, product_category, product_sub_category NULLS LAST
       ) AS row_number
FROM stock_position
WHERE product_category IS NOT NULL
