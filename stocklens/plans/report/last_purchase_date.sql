-- uses: last_receipt_from_orders, last_receipt_from_moves
WITH candidates AS (
    SELECT product_code, branch_code, last_po_date::DATE::TIMESTAMP AS seen FROM last_receipt_from_orders
    UNION ALL
    FROM last_receipt_from_moves
)
SELECT product_code, branch_code, if(count(seen) = count(*), max(seen), NULL) AS last_po_date
FROM candidates
GROUP BY ALL
