SELECT product AS product_code, branch AS branch_code,
       coalesce(sum(physical), 0) AS physical_stock, coalesce(sum(available_spot), 0) AS sales_stock
FROM stock_balances
WHERE product IS NOT NULL AND branch IS NOT NULL
GROUP BY product, branch
