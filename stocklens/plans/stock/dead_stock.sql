-- uses: keyed_stock, keyed_lines, product_facts
WITH last_sales AS (
    SELECT product_code, branch_code, max(invoice_date) AS last_sale_date, min(age)::INT AS idle_days
    FROM keyed_lines
    WHERE units > 0 AND age > 0
    GROUP BY ALL
), selling AS (
    SELECT product_code, count(*) AS branches FROM last_sales WHERE idle_days <= 180 GROUP BY ALL
)
SELECT product_code, branch_code, physical_stock::DOUBLE AS physical_stock, last_sale_date, idle_days,
       (physical_stock * unit_cost)::DOUBLE AS stock_value, coalesce(branches, 0) AS selling_branches
FROM keyed_stock
LEFT JOIN last_sales USING (product_code, branch_code)
LEFT JOIN selling USING (product_code)
LEFT JOIN product_facts USING (product_code)
WHERE physical_stock > 0 AND (idle_days IS NULL OR idle_days > 180)
