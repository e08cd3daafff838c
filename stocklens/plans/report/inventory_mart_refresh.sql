-- uses: inventory_report
WITH at_start AS (
    SELECT product AS product_code, branch AS branch_code FROM stock_balances
    UNION SELECT product_code, branch_code FROM open_purchases
    UNION SELECT product_code, branch_code FROM invoice_lines WHERE loaded_at < TIMESTAMP '2025-08-25'
    UNION SELECT product_code, branch_code FROM coded_quants
          WHERE in_transit OR (in_staging AND starts_with(product_code, 'P'))
), in_batch AS (
    SELECT DISTINCT product_code, branch_code FROM invoice_lines WHERE loaded_at >= TIMESTAMP '2025-08-25'
)
SELECT r.* EXCLUDE (row_number),
       CASE WHEN b.product_code IS NULL THEN 'kept' WHEN s.product_code IS NULL THEN 'inserted' ELSE 'updated' END
           AS refresh_action
FROM inventory_report r
LEFT JOIN in_batch b ON b.product_code = r.product_code AND b.branch_code IS NOT DISTINCT FROM r.branch_code
LEFT JOIN at_start s ON s.product_code = r.product_code AND s.branch_code IS NOT DISTINCT FROM r.branch_code
