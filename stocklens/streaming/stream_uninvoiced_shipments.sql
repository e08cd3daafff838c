-- uses: coded_moves
WITH shipments AS (
    SELECT move_id, product_code, from_branch AS branch_code, move_date::DATE AS ship_date, quantity
    FROM coded_moves
    WHERE location_dest_id = 9 AND move_state = 'done' AND quantity > 0
)
SELECT s.* REPLACE (quantity::DOUBLE AS quantity), ship_date + 7 < DATE '2025-09-01' AS overdue
FROM (FROM shipments WHERE COLUMNS(*) IS NOT NULL) s
ANTI JOIN invoice_lines i
       ON data_type = 'erp_b' AND i.product_code = s.product_code AND i.branch_code = s.branch_code
      AND quantity_invoiced = s.quantity AND invoice_date BETWEEN ship_date AND ship_date + 7
