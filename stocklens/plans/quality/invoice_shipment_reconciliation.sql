-- uses: coded_moves
WITH bookings(product_code, branch_code, booked_on, invoiced, shipped) AS (
    SELECT product_code, branch_code, invoice_date, quantity_invoiced, 0 FROM invoice_lines WHERE data_type = 'erp_b'
    UNION ALL
    SELECT product_code, from_branch, move_date::DATE, 0, quantity
    FROM coded_moves WHERE move_state = 'done' AND location_dest_id = 9
    UNION ALL
    SELECT product_code, to_branch, move_date::DATE, 0, -quantity
    FROM coded_moves WHERE move_state = 'done' AND location_id = 9
), monthly AS (
    SELECT product_code, branch_code, date_trunc('month', booked_on)::DATE AS month_start,
           coalesce(sum(invoiced), 0) AS invoiced, coalesce(sum(shipped), 0) AS shipped
    FROM bookings
    WHERE product_code IS NOT NULL AND branch_code IS NOT NULL AND booked_on IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, branch_code, month_start, invoiced::DOUBLE AS invoiced_quantity,
       shipped::DOUBLE AS shipped_quantity, (invoiced - shipped)::DOUBLE AS difference,
       (sum(invoiced - shipped) OVER (PARTITION BY product_code, branch_code ORDER BY month_start))::DOUBLE
           AS running_difference
FROM monthly
WHERE invoiced <> shipped
