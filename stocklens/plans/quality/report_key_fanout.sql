-- uses: inventory_report, product_facts
WITH shown AS (
    SELECT product_code, branch_code, count(*) AS report_rows,
           sum(physical_stock_quantity::DECIMAL(38, 4)) AS shown_physical
    FROM inventory_report
    GROUP BY ALL
), held AS (
    SELECT product AS product_code, branch AS branch_code, count(*) AS n, sum(physical) AS physical
    FROM stock_balances
    GROUP BY ALL
), ordered AS (
    SELECT product_code, branch_code, count(*) AS n FROM open_purchases GROUP BY ALL
)
SELECT product_code, branch_code, coalesce(held.n, 0) AS balance_rows, coalesce(ordered.n, 0) AS purchase_rows,
       categorised_rows AS master_rows, report_rows,
       (shown_physical - coalesce(physical, 0))::DOUBLE AS overstated_physical
FROM shown
JOIN product_facts USING (product_code)
LEFT JOIN held USING (product_code, branch_code)
LEFT JOIN ordered USING (product_code, branch_code)
WHERE report_rows >= 2
