-- uses: coded_order_lines
SELECT product_code, branch_code, max(date_done) + INTERVAL 7 HOUR AS last_po_date
FROM coded_order_lines
LEFT JOIN (FROM stock_pickings WHERE picking_state = 'done') ON origin = order_name
WHERE order_type = 'purchase' AND starts_with(product_code, 'P') AND branch_code IS NOT NULL
GROUP BY ALL
