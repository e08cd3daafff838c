-- uses: aged_lines
SELECT * FROM aged_lines WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
