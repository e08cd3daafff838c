-- uses: keyed_lines, keyed_stock, product_facts
WITH sold AS (
    SELECT product_code, branch_code, product_category, sum(units) AS units
    FROM keyed_lines JOIN product_facts USING (product_code)
    WHERE age BETWEEN 1 AND 30 AND product_category IS NOT NULL
    GROUP BY ALL
)
SELECT branch_code, product_category, (row_number() OVER (shelf ORDER BY units DESC, product_code))::INT AS sales_rank,
       product_code, units::DOUBLE AS sold_30d, units::DOUBLE / (sum(units) OVER shelf)::DOUBLE AS category_share,
       coalesce(keyed_stock.sales_stock, 0)::DOUBLE AS sales_stock
FROM sold LEFT JOIN keyed_stock USING (product_code, branch_code)
WHERE units > 0
WINDOW shelf AS (PARTITION BY branch_code, product_category)
QUALIFY sales_rank <= 10
