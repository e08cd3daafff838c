-- uses: daily_balances
WITH days AS (
    SELECT *, lag(balance, 1, 0) OVER (PARTITION BY product_code, branch_code ORDER BY day) AS opening
    FROM daily_balances
), counted AS (
    SELECT product_code, branch_code, (count(*) FILTER (opening > 0))::INT AS stocked_days,
           (count(*) FILTER (opening <= 0 AND balance <= 0))::INT AS empty_days,
           sum(if(opening > 0, went, 0)) AS when_stocked, sum(if(opening <= 0 AND balance <= 0, went, 0)) AS when_empty
    FROM days
    WHERE day >= DATE '2025-09-01' - 180
    GROUP BY product_code, branch_code
), pooled AS (
    SELECT product_code, sum(when_stocked)::DOUBLE / sum(stocked_days) AS product_rate
    FROM counted
    GROUP BY product_code
    HAVING sum(stocked_days) >= 14
)
SELECT product_code, branch_code, stocked_days, empty_days, when_stocked::DOUBLE AS issued_when_stocked,
       when_empty::DOUBLE AS issued_when_empty,
       if(stocked_days >= 14, issued_when_stocked / stocked_days, product_rate) AS daily_rate,
       if(daily_rate IS NULL, NULL, greatest(daily_rate * empty_days - issued_when_empty, 0)) AS lost_quantity
FROM counted LEFT JOIN pooled USING (product_code)
WHERE empty_days > 0
