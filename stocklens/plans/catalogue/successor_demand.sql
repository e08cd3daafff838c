-- uses: product_facts, aged_lines
WITH RECURSIVE walks(product_code, reached, visited) AS (
    SELECT product_code, product_code, [product_code] FROM product_facts
    UNION ALL
    SELECT w.product_code, replaced_by, list_append(visited, replaced_by)
    FROM walks w JOIN product_facts f ON f.product_code = reached
    WHERE replaced_by IS NOT NULL AND NOT list_contains(visited, replaced_by)
), ends AS (
    SELECT w.product_code, reached AS current_code, (len(visited) - 1)::INT AS hops
    FROM walks w LEFT JOIN product_facts f ON f.product_code = reached
    WHERE replaced_by IS NULL
), sold AS (
    SELECT product_code, sum(units) AS units FROM aged_lines WHERE age BETWEEN 1 AND 180 GROUP BY ALL
)
SELECT product_code, current_code, hops, coalesce(units, 0)::DOUBLE AS own_sold_180d,
       if(current_code IS NULL, NULL, sum(coalesce(units, 0)) OVER (PARTITION BY current_code))::DOUBLE
           AS family_sold_180d
FROM product_facts LEFT JOIN ends USING (product_code) LEFT JOIN sold USING (product_code)
