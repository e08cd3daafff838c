WITH once AS (
    SELECT DISTINCT * FROM invoice_lines
), pairs AS (
    SELECT product_code, branch_code, invoice_date, quantity_invoiced FROM once WHERE data_type = 'legacy'
    INTERSECT ALL
    SELECT product_code, branch_code, invoice_date, quantity_invoiced FROM once WHERE data_type = 'erp_a'
)
SELECT product_code, branch_code, invoice_date, count(*) AS pair_count,
       sum(quantity_invoiced)::DOUBLE AS double_counted_quantity
FROM pairs
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
