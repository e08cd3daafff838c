-- uses: keyed_lines
WITH weekly AS (
    SELECT product_code, branch_code, date_trunc('week', invoice_date)::DATE AS week_start, sum(units) AS units
    FROM keyed_lines
    WHERE invoice_date BETWEEN DATE '2025-03-03' AND DATE '2025-08-31'
    GROUP BY ALL
), calendar AS (
    SELECT product_code, branch_code,
           unnest(generate_series(first_week, DATE '2025-08-25', INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT product_code, branch_code, min(week_start) AS first_week FROM weekly GROUP BY ALL)
)
SELECT product_code, branch_code, week_start, coalesce(units, 0)::DOUBLE AS quantity,
       (sum(coalesce(units, 0)) OVER last_four)::DOUBLE / count(*) OVER last_four AS average_4_weeks
FROM calendar LEFT JOIN weekly USING (product_code, branch_code, week_start)
WINDOW last_four AS (PARTITION BY product_code, branch_code ORDER BY week_start ROWS 3 PRECEDING)
