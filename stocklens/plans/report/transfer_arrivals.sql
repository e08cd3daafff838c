-- uses: coded_order_lines
SELECT order_line_id, product_code, branch_code, eta AS last_to_date_origin, order_status AS transfer_status,
       if(order_status IS NULL OR order_status IN ('received', 'done'), eta, NULL) AS last_to_date
FROM coded_order_lines
WHERE order_type = 'transfer'
