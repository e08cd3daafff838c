WITH delayed AS (
    SELECT data_type, date_trunc('month', invoice_date)::DATE AS month_start,
           greatest(loaded_at::DATE - invoice_date, 0)::INT AS delay
    FROM invoice_lines
    WHERE invoice_date IS NOT NULL
)
SELECT data_type, month_start, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_days, max(delay) AS most_days,
       count(*) AS line_count, count(*) FILTER (delay > 0) AS late_lines
FROM delayed
GROUP BY data_type, month_start
