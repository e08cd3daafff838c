-- uses: keyed_lines, product_facts
WITH monthly AS (
    SELECT branch_code, product_category, date_trunc('month', invoice_date)::DATE AS month_start, sum(units) AS units
    FROM keyed_lines LEFT JOIN product_facts USING (product_code)
    WHERE age > 0
    GROUP BY ALL
)
SELECT m.branch_code, m.product_category, m.month_start, m.units::DOUBLE AS quantity,
       p.units::DOUBLE AS prior_year_quantity,
       if(p.units > 0, (m.units - p.units)::DOUBLE / p.units::DOUBLE, NULL) AS growth,
       (sum(m.units) OVER (PARTITION BY m.branch_code, m.product_category, year(m.month_start)
                           ORDER BY m.month_start))::DOUBLE AS year_to_date
FROM monthly m
LEFT JOIN monthly p ON p.branch_code = m.branch_code AND p.product_category IS NOT DISTINCT FROM m.product_category
                   AND p.month_start = m.month_start - INTERVAL 1 YEAR
