SELECT default_code AS product_code, min(product_category) AS product_category, max(unit_cost) AS unit_cost,
       min(replaced_by) AS replaced_by, count(product_category) AS categorised_rows
FROM product_master
WHERE default_code IS NOT NULL
GROUP BY default_code
