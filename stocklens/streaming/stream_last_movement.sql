-- uses: last_receipt_from_moves, last_sale_from_moves
SELECT product_code, branch_code, max(last_po_date) AS last_po_date, max(last_so_date) AS last_so_date
FROM (FROM last_receipt_from_moves UNION ALL BY NAME FROM last_sale_from_moves)
GROUP BY ALL
