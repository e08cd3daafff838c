-- uses: aged_lines, product_facts
WITH valued AS (
    SELECT product_code, sum(units) * unit_cost AS worth
    FROM aged_lines JOIN product_facts USING (product_code)
    WHERE age BETWEEN 1 AND 365
    GROUP BY product_code, unit_cost
), ranked AS (
    SELECT *, row_number() OVER by_worth AS value_rank, sum(worth) OVER by_worth AS so_far, sum(worth) OVER () AS total
    FROM valued
    WHERE worth > 0
    WINDOW by_worth AS (ORDER BY worth DESC, product_code)
)
SELECT product_code, worth::DOUBLE AS usage_value, value_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - worth < total * 0.80 THEN 'A' WHEN so_far - worth < total * 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
