-- uses: exact_ledger
-- The balance on every single day from a key's first movement to the day before the report date.
WITH calendar AS (
    SELECT product_code, branch_code, unnest(generate_series(first_day, DATE '2025-08-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT product_code, branch_code, min(ledger_date) AS first_day FROM exact_ledger GROUP BY ALL)
)
SELECT c.*, balance, if(ledger_date = day, went, 0) AS went
FROM calendar c
ASOF JOIN exact_ledger l ON l.product_code = c.product_code AND l.branch_code = c.branch_code AND ledger_date <= day
