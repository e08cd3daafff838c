-- uses: keyed_lines, product_facts
WITH entries(product_code, branch_code, physical, sellable, sold) AS (
    SELECT product, branch, physical, available_spot, 0 FROM stock_balances WHERE branch IS NOT NULL
    UNION ALL
    SELECT product_code, branch_code, 0, 0, units FROM keyed_lines WHERE age BETWEEN 1 AND 60
)
SELECT CASE grouping(branch_code, product_category)
            WHEN 0 THEN 'branch_category' WHEN 1 THEN 'branch' WHEN 2 THEN 'category' ELSE 'total'
       END AS rollup_level,
       branch_code, product_category,
       count(DISTINCT product_code) FILTER (physical > 0) AS stocked_products,
       coalesce(sum(physical), 0)::DOUBLE AS physical_stock,
       coalesce(sum(sellable), 0)::DOUBLE AS sales_stock,
       sum(sold)::DOUBLE AS sold_60d,
       (60 * coalesce(sum(physical), 0))::DOUBLE / nullif(sum(sold), 0)::DOUBLE AS day_of_inventory
FROM entries JOIN product_facts USING (product_code)
WHERE product_category IS NOT NULL
GROUP BY CUBE (branch_code, product_category)
HAVING count(*) > 0
