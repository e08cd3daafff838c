-- uses: first_receipts
SELECT supplier_id, count(*) AS received_orders, sum(actual_days)::DOUBLE / count(*) AS mean_days,
       list(actual_days ORDER BY actual_days)[(count(*) + 1) // 2] AS median_days,
       list(actual_days ORDER BY actual_days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (actual_days <= planned_days) / nullif(count(planned_days), 0) AS on_time_share
FROM first_receipts
WHERE supplier_id IS NOT NULL AND actual_days IS NOT NULL
GROUP BY supplier_id
