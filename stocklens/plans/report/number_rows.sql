-- uses: key_spine
SELECT branch_code, product_code, row_number() OVER (ORDER BY branch_code NULLS LAST, product_code) AS row_number
FROM key_spine SEMI JOIN product_master ON default_code = product_code AND product_category IS NOT NULL
