-- uses: product_attributes, keyed_stock, open_purchase_quantity, staging_stock, in_transit_stock, sales_velocity
-- uses: last_receipt_from_orders, last_receipt_from_moves, last_sale_from_invoices, last_sale_from_moves
-- uses: last_transfer_date
WITH listed AS (
    SELECT product AS product_code, branch AS branch_code FROM stock_balances
    UNION SELECT product_code, branch_code FROM open_purchases
    UNION SELECT product_code, branch_code FROM invoice_lines
    UNION SELECT product_code, branch_code FROM coded_quants
          WHERE in_transit OR (in_staging AND location_usage = 'internal' AND starts_with(product_code, 'P'))
), measured AS (
    SELECT branch_code, product_code, product_name, product_category, sub_category AS product_sub_category,
           ifnull(physical_stock, 0)::DOUBLE AS physical_stock_quantity,
           ifnull(sales_stock, 0)::DOUBLE AS sale_stock_quantity,
           ifnull(internal_quantity, 0) AS staging_quantity,
           ifnull(transit_quantity, 0) AS in_transit_quantity,
           ifnull(purchase_quantity_po, 0) AS purhase_order_quantity,
           ifnull(COLUMNS('avg_day_(\d+)'), 0) AS 'average_sale_\1day_quantity',
           greatest(ordered.last_po_date::DATE::TIMESTAMP, received.last_po_date) AS last_purchase_order_date,
           greatest(invoiced.last_so_date::TIMESTAMP, shipped.last_so_date) AS last_sale_order_date,
           last_arrived_date AS last_transfer_order_date
    FROM listed
    JOIN product_attributes USING (product_code)
    LEFT JOIN keyed_stock USING (product_code, branch_code)
    LEFT JOIN staging_stock USING (product_code, branch_code)
    LEFT JOIN in_transit_stock USING (product_code, branch_code)
    LEFT JOIN open_purchase_quantity USING (product_code, branch_code)
    LEFT JOIN sales_velocity USING (product_code, branch_code)
    LEFT JOIN last_receipt_from_orders ordered USING (product_code, branch_code)
    LEFT JOIN last_receipt_from_moves received USING (product_code, branch_code)
    LEFT JOIN last_sale_from_invoices invoiced USING (product_code, branch_code)
    LEFT JOIN last_sale_from_moves shipped USING (product_code, branch_code)
    LEFT JOIN last_transfer_date USING (product_code, branch_code)
    WHERE product_category IS NOT NULL
)
SELECT *,
       (last_purchase_order_date::DATE - last_sale_order_date::DATE)::INT AS lead_time_so_po_in_day,
       coalesce((-lead_time_so_po_in_day)::VARCHAR, 'no po') AS lead_time_po_so_in_day,
       if(last_purchase_order_date > last_sale_order_date AND last_transfer_order_date > last_sale_order_date,
          'new stock', 'old stock') AS stock_condition,
       if(average_sale_60day_quantity > 0, 'sales', 'no sales') AS sale_condition,
       physical_stock_quantity / nullif(average_sale_60day_quantity, 0) AS day_of_inventory,
       sale_stock_quantity / nullif(average_sale_60day_quantity, 0) AS day_of_supply,
       coalesce(day_of_supply, 9999999) AS day_of_supply_with_overflow,
       row_number() OVER (
           ORDER BY branch_code NULLS LAST, product_code, physical_stock_quantity, sale_stock_quantity,
                    purhase_order_quantity, product_name NULLS LAST, product_category, product_sub_category NULLS LAST
       ) AS row_number
FROM measured
