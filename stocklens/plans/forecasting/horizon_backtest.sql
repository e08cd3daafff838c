-- uses: keyed_lines
WITH trials AS (
    SELECT origin, unnest([7, 14, 30, 60, 90, 180]) AS horizon_days
    FROM (SELECT unnest(generate_series(DATE '2024-09-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS origin)
), cases AS (
    SELECT branch_code, horizon_days,
           sum(if(origin - invoice_date BETWEEN 1 AND horizon_days, units, 0)) AS sold,
           sum(if(invoice_date >= origin, units, 0)) AS actual,
           (30 * sold - horizon_days * actual)::DOUBLE / horizon_days AS miss
    FROM keyed_lines JOIN trials ON invoice_date BETWEEN origin - 180 AND origin + 29
    GROUP BY product_code, branch_code, origin, horizon_days
    HAVING min(invoice_date) < origin
)
SELECT branch_code, horizon_days, count(*) AS case_count, (30 * sum(sold))::DOUBLE / horizon_days AS forecast_quantity,
       sum(actual)::DOUBLE AS actual_quantity, avg(abs(miss)) AS mean_absolute_error,
       sqrt(avg(miss * miss)) AS root_mean_squared_error
FROM cases
GROUP BY branch_code, horizon_days
