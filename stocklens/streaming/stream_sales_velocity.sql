-- uses: sales_velocity, last_sale_from_invoices
SELECT v.*, last_so_date AS last_invoice_date
FROM sales_velocity v
JOIN last_sale_from_invoices s
  ON s.product_code IS NOT DISTINCT FROM v.product_code AND s.branch_code IS NOT DISTINCT FROM v.branch_code
