-- uses: aged_lines, product_facts
WITH sold AS (
    SELECT product_category, month(invoice_date) AS month_of_year, sum(units) AS units
    FROM aged_lines JOIN product_facts USING (product_code)
    WHERE age BETWEEN 1 AND 731 AND product_category IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(1, 13)) AS month_of_year, unnest([62, 57, 62, 60, 62, 60, 62, 62, 60, 62, 60, 62]) AS length
    FROM (SELECT product_category, sum(units) AS total FROM sold GROUP BY ALL)
)
SELECT product_category, month_of_year::INT AS month_of_year, coalesce(units, 0)::DOUBLE AS quantity,
       quantity / length AS daily_rate, if(total > 0, daily_rate / (total::DOUBLE / 731), NULL) AS seasonal_index
FROM grid LEFT JOIN sold USING (product_category, month_of_year)
