-- uses: coded_moves
SELECT product_code, from_branch AS branch_code, max(move_date) AS last_so_date
FROM coded_moves
WHERE location_dest_id = 9 AND starts_with(product_code, 'P')
GROUP BY ALL
