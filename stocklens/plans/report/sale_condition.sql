-- uses: keyed_lines, keyed_stock
WITH sold AS (
    SELECT product_code, branch_code, sum(units) FILTER (age BETWEEN 1 AND 60) AS lately,
           sum(units) FILTER (DATE '2025-08-01' - invoice_date BETWEEN 1 AND 60) AS earlier
    FROM keyed_lines
    GROUP BY ALL
)
SELECT product_code, branch_code, coalesce(lately, 0)::DOUBLE / 60 AS avg_day_60,
       if(lately > 0, 'sales', 'no sales') AS sale_condition,
       if(earlier > 0, 'sales', 'no sales') AS previous_condition
FROM sold FULL JOIN keyed_stock USING (product_code, branch_code)
