-- uses: coded_moves
WITH counted AS (
    FROM coded_moves
    WHERE move_state = 'done' AND move_date IS NOT NULL AND quantity > 0 AND product_code IS NOT NULL
      AND from_branch IS DISTINCT FROM to_branch
), sides(product_code, branch_code, ledger_date, came, went) AS (
    SELECT product_code, to_branch, move_date::DATE, quantity, 0 FROM counted WHERE to_branch IS NOT NULL
    UNION ALL
    SELECT product_code, from_branch, move_date::DATE, 0, quantity FROM counted WHERE from_branch IS NOT NULL
)
SELECT *, sum(came - went) OVER (PARTITION BY product_code, branch_code ORDER BY ledger_date) AS balance
FROM (SELECT product_code, branch_code, ledger_date, sum(came) AS came, sum(went) AS went FROM sides GROUP BY ALL)
