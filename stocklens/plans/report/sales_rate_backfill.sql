WITH report_dates AS (
    SELECT unnest(generate_series(DATE '2024-10-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS as_of
), known AS (
    SELECT as_of, product_code, branch_code, as_of - invoice_date AS age, coalesce(quantity_invoiced, 0) AS units
    FROM invoice_lines JOIN report_dates ON invoice_date BETWEEN as_of - 180 AND as_of - 1 AND loaded_at < as_of
)
SELECT as_of, product_code, branch_code,
       sum(if(age <= 7, units, 0))::DOUBLE / 7 AS avg_day_7,
       sum(if(age <= 14, units, 0))::DOUBLE / 14 AS avg_day_14,
       sum(if(age <= 30, units, 0))::DOUBLE / 30 AS avg_day_30,
       sum(if(age <= 60, units, 0))::DOUBLE / 60 AS avg_day_60,
       sum(if(age <= 90, units, 0))::DOUBLE / 90 AS avg_day_90,
       sum(units)::DOUBLE / 180 AS avg_day_180
FROM known
GROUP BY ALL
