-- uses: recent_sales, keyed_stock
WITH used AS (
    SELECT product_code, branch_code, sum(units) AS units FROM keyed_lines WHERE age <= 0 GROUP BY ALL
), covered AS (
    SELECT product_code, branch_code, sold_60d, coalesce(sales_stock, 0) - coalesce(units, 0) AS remaining
    FROM recent_sales
    LEFT JOIN keyed_stock USING (product_code, branch_code)
    LEFT JOIN used USING (product_code, branch_code)
)
SELECT product_code, branch_code, remaining::DOUBLE AS remaining_stock, sold_60d::DOUBLE / 60 AS avg_day_60,
       remaining_stock / avg_day_60 AS days_left
FROM covered
WHERE sold_60d > 0 AND remaining * 60 < sold_60d * 7
