-- uses: coded_moves
WITH receipts AS (
    SELECT move_id, product_code, to_branch AS branch_code, move_date::DATE AS receipt_date
    FROM coded_moves
    WHERE location_id = 8 AND move_state = 'done'
), sale_days AS (
    SELECT DISTINCT product_code, branch_code, invoice_date FROM invoice_lines WHERE quantity_invoiced > 0
)
SELECT move_id, product_code, branch_code, receipt_date,
       max(invoice_date) FILTER (invoice_date < receipt_date) AS previous_sale_date,
       min(invoice_date) FILTER (invoice_date >= receipt_date) AS next_sale_date,
       (next_sale_date - receipt_date)::INT AS wait_days
FROM (FROM receipts WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN sale_days USING (product_code, branch_code)
GROUP BY move_id, product_code, branch_code, receipt_date
