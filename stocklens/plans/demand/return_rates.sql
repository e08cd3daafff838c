-- uses: aged_lines, product_facts
WITH gross AS (
    SELECT product_code, product_category, sum(greatest(units, 0)) AS sold, sum(greatest(-units, 0)) AS returned
    FROM aged_lines LEFT JOIN product_facts USING (product_code)
    WHERE age BETWEEN 1 AND 180 AND product_code IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, product_category, sold::DOUBLE AS sold_quantity, returned::DOUBLE AS returned_quantity,
       returned::DOUBLE / nullif(sold, 0)::DOUBLE AS return_rate,
       if(product_category IS NULL, NULL,
          (sum(returned) OVER category)::DOUBLE / nullif(sum(sold) OVER category, 0)::DOUBLE) AS category_return_rate
FROM gross
WINDOW category AS (PARTITION BY product_category)
