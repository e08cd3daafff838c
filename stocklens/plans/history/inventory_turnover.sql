-- uses: daily_balances
SELECT product_code, branch_code, sum(greatest(balance, 0))::DOUBLE / 180 AS average_stock,
       (count(*) FILTER (balance > 0))::INT AS days_in_stock, sum(went)::DOUBLE AS issued_quantity,
       issued_quantity / nullif(average_stock, 0) AS turnover
FROM daily_balances
WHERE day >= DATE '2025-09-01' - 180
GROUP BY product_code, branch_code
