-- uses: coded_order_lines
SELECT product_code, branch_code, order_type, count(DISTINCT order_id) AS order_count,
       sum(outstanding)::DOUBLE AS open_quantity, max(DATE '2025-09-01' - eta::DATE)::INT AS most_days_late
FROM coded_order_lines
WHERE is_awaited AND outstanding > 0 AND eta < TIMESTAMP '2025-09-01'
GROUP BY ALL
