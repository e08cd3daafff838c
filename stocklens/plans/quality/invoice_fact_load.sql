WITH checked AS (
    SELECT data_type, quantity_invoiced,
           CASE WHEN row_number() OVER (
                        PARTITION BY line_id, product_code, branch_code, invoice_date, quantity_invoiced,
                                     data_type, loaded_at
                     ) > 1 THEN 'repeat'
                WHEN coalesce(product_code, '') = '' THEN 'no_product'
                WHEN coalesce(branch_code, '') = '' THEN 'no_branch'
                WHEN invoice_date IS NULL THEN 'no_date'
                WHEN quantity_invoiced IS NULL THEN 'no_quantity'
                WHEN product_code IN (SELECT default_code FROM product_master) THEN 'loaded'
                ELSE 'unknown_product'
           END AS outcome
    FROM invoice_lines
)
SELECT data_type, outcome, count(*) AS line_count, coalesce(sum(quantity_invoiced), 0)::DOUBLE AS quantity
FROM checked
GROUP BY ALL
