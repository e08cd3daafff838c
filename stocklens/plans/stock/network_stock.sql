-- uses: keyed_stock
WITH totals AS (
    SELECT product AS product_code,
           coalesce(sum(physical) FILTER (stock_view = 'dc'), 0)::DOUBLE AS dc_physical,
           coalesce(sum(physical) FILTER (stock_view = 'branch'), 0)::DOUBLE AS branch_physical,
           coalesce(sum(available_spot), 0)::DOUBLE AS sales_stock
    FROM stock_balances
    WHERE product IS NOT NULL AND branch IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT product_code, count(*) OVER (PARTITION BY product_code) AS branches, branch_code, physical_stock
    FROM keyed_stock
    WHERE physical_stock > 0
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY physical_stock DESC, branch_code) = 1
)
SELECT totals.*, coalesce(branches, 0) AS stocked_branches, branch_code AS top_branch,
       physical_stock::DOUBLE AS top_physical
FROM totals LEFT JOIN leaders USING (product_code)
