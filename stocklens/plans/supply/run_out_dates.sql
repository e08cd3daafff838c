-- uses: recent_sales, keyed_stock, coded_order_lines
WITH due AS (
    SELECT product_code, branch_code, eta::DATE - DATE '2025-09-01' AS due_day, outstanding
    FROM coded_order_lines
    WHERE is_awaited AND outstanding > 0 AND eta >= TIMESTAMP '2025-09-01'
), selling AS (
    SELECT product_code, branch_code, sold_60d, greatest(sales_stock, 0) AS stock
    FROM recent_sales LEFT JOIN keyed_stock USING (product_code, branch_code)
    WHERE sold_60d > 0
), cutoffs AS (
    SELECT product_code, branch_code, due_day AS cutoff FROM due UNION SELECT product_code, branch_code, 0 FROM selling
), covers AS (
    SELECT product_code, branch_code, sold_60d, min(due_day) FILTER (due_day > cutoff) AS next_day,
           ((stock + sum(if(due_day <= cutoff, outstanding, 0))) * 600000)::HUGEINT // (sold_60d * 10000)::HUGEINT AS days
    FROM selling JOIN cutoffs USING (product_code, branch_code) LEFT JOIN due USING (product_code, branch_code)
    GROUP BY product_code, branch_code, sold_60d, stock, cutoff
)
SELECT product_code, branch_code, sold_60d::DOUBLE / 60 AS avg_day_60,
       CASE WHEN days <= DATE '9999-12-31' - DATE '2025-09-01' THEN DATE '2025-09-01' + days::INT END AS run_out_date,
       DATE '2025-09-01' + next_day::INT AS next_arrival_date
FROM covers
WHERE next_day IS NULL OR days < next_day
QUALIFY row_number() OVER (PARTITION BY product_code, branch_code ORDER BY next_day NULLS LAST) = 1
