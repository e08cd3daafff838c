-- uses: keyed_lines
SELECT product_code, branch_code, sum(units) AS sold_60d FROM keyed_lines WHERE age BETWEEN 1 AND 60 GROUP BY ALL
