-- uses: inventory_report, product_facts
WITH seen AS (
    SELECT product_code, branch_code, 'spine' AS origin FROM key_spine
    UNION SELECT product_code, branch_code, 'staging' FROM staging_stock
    UNION SELECT product_code, branch_code, 'movement' FROM last_purchase_date
    UNION SELECT product_code, branch_code, 'movement' FROM last_sale_date
    UNION SELECT product_code, branch_code, 'movement' FROM transfer_arrivals
    UNION SELECT product_code, branch_code, 'report' FROM inventory_report
), omitted AS (
    SELECT product_code, branch_code, bool_or(origin = 'spine') AS in_spine, bool_or(origin = 'staging') AS staged
    FROM seen
    GROUP BY ALL
    HAVING NOT bool_or(origin = 'report')
)
SELECT o.product_code, o.branch_code,
       CASE WHEN o.product_code IS NULL THEN 'no_product_code'
            WHEN NOT in_spine THEN if(staged, 'staging_prefix', 'movements_only')
            WHEN f.product_code IS NULL THEN 'not_in_master'
            ELSE 'no_category'
       END AS reason,
       coalesce(sum(s.physical), 0)::DOUBLE AS hidden_physical
FROM omitted o
LEFT JOIN product_facts f ON f.product_code = o.product_code
LEFT JOIN stock_balances s
       ON s.product IS NOT DISTINCT FROM o.product_code AND s.branch IS NOT DISTINCT FROM o.branch_code
GROUP BY ALL
