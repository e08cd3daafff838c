-- uses: daily_balances
WITH empty_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY product_code, branch_code ORDER BY day))::INT AS spell
    FROM daily_balances
    WHERE balance <= 0
)
SELECT product_code, branch_code, min(day) AS start_date, nullif(max(day) + 1, DATE '2025-09-01') AS restocked_date,
       count(*)::INT AS days_out, min(balance)::DOUBLE AS lowest_balance
FROM empty_days
GROUP BY product_code, branch_code, spell
