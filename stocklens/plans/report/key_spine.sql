-- uses: coded_quants
SELECT product AS product_code, branch AS branch_code FROM stock_balances
UNION SELECT product_code, branch_code FROM open_purchases
UNION SELECT product_code, branch_code FROM invoice_lines
UNION SELECT product_code, branch_code FROM coded_quants
      WHERE in_transit OR (in_staging AND starts_with(product_code, 'P'))
