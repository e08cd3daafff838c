-- uses: keyed_lines
WITH daily AS (
    SELECT product_code, branch_code, invoice_date, sum(units) AS units FROM keyed_lines WHERE age > 0 GROUP BY ALL
), demands AS (
    SELECT *,
           invoice_date - lag(invoice_date) OVER (PARTITION BY product_code, branch_code ORDER BY invoice_date) AS gap
    FROM daily
    WHERE units > 0
), series AS (
    SELECT product_code, branch_code, count(*) AS demand_days, list(units::DOUBLE ORDER BY invoice_date) AS sizes,
           list(gap::DOUBLE ORDER BY invoice_date) FILTER (gap IS NOT NULL) AS gaps
    FROM demands
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT product_code, branch_code, demand_days,
       list_reduce(sizes, lambda so_far, latest: 0.9 * so_far + 0.1 * latest) AS smoothed_size,
       list_reduce(gaps, lambda so_far, latest: 0.9 * so_far + 0.1 * latest) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_forecast
FROM series
