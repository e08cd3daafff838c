-- uses: last_sale_from_invoices, last_sale_from_moves
WITH candidates AS (
    SELECT product_code, branch_code, last_so_date::TIMESTAMP AS seen FROM last_sale_from_invoices
    UNION ALL
    FROM last_sale_from_moves
)
SELECT product_code, branch_code, if(count(seen) = count(*), max(seen), NULL) AS last_so_date
FROM candidates
GROUP BY ALL
