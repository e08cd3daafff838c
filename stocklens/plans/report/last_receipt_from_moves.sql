-- uses: coded_moves
SELECT product_code, to_branch AS branch_code, max(move_date) AS last_po_date
FROM coded_moves
WHERE location_id = 8 AND starts_with(product_code, 'P')
GROUP BY ALL
