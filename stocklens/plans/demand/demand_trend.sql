-- uses: keyed_lines
WITH weekly AS (
    SELECT product_code, branch_code, (invoice_date - DATE '2024-09-02') // 7 AS week, sum(units) AS units
    FROM keyed_lines
    WHERE invoice_date BETWEEN DATE '2024-09-02' AND DATE '2025-08-31'
    GROUP BY ALL
), filled AS (
    SELECT product_code, branch_code, week - 25.5 AS x, coalesce(units, 0) AS y
    FROM (SELECT *, unnest(range(52)) AS week FROM (SELECT DISTINCT product_code, branch_code FROM weekly))
    LEFT JOIN weekly USING (product_code, branch_code, week)
)
SELECT product_code, branch_code, sum(y)::DOUBLE / 52 AS weekly_mean,
       sum(x * y)::DOUBLE / sum(x * x)::DOUBLE AS weekly_slope,
       if(min(y) = max(y), NULL, pow(sum(x * y)::DOUBLE, 2) / sum(x * x)::DOUBLE / (52 * var_pop(y))) AS r_squared
FROM filled
GROUP BY ALL
