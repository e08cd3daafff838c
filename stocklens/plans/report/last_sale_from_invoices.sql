SELECT product_code, branch_code, max(invoice_date) AS last_so_date FROM invoice_lines GROUP BY ALL
