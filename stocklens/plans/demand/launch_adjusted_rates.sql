-- uses: recent_sales
WITH launches AS (
    SELECT product_code, branch_code, min(invoice_date) AS first_sale_date, max(age)::INT AS days_on_sale
    FROM keyed_lines
    WHERE units > 0 AND age > 0
    GROUP BY ALL
), since_launch AS (
    SELECT product_code, branch_code, sum(units) AS sold
    FROM launches JOIN keyed_lines USING (product_code, branch_code)
    WHERE age BETWEEN 1 AND days_on_sale
    GROUP BY ALL
)
SELECT launches.*, sold_60d::DOUBLE / 60 AS avg_day_60, sold::DOUBLE / days_on_sale AS avg_day_since_launch
FROM launches JOIN recent_sales USING (product_code, branch_code) JOIN since_launch USING (product_code, branch_code)
WHERE days_on_sale < 60
