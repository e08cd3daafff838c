-- Every order line with its header, its product code and the code of the branch that gets the goods.
SELECT l.order_type, l.order_line_id, l.order_id, l.ordered_quantity, l.received_quantity,
       h.order_name, h.order_status, h.supplier_id, h.ordered_at, h.eta,
       p.default_code AS product_code, b.branch_code,
       coalesce(l.ordered_quantity, 0) - coalesce(l.received_quantity, 0) AS outstanding,
       h.order_status = CASE l.order_type WHEN 'purchase' THEN 'purchase' WHEN 'transfer' THEN 'shipped' END
           AS is_awaited
FROM order_lines l
LEFT JOIN order_headers h ON h.order_type = l.order_type AND h.order_id = l.order_id
LEFT JOIN erp_products p ON p.erp = 'a' AND p.product_id = l.product_id
LEFT JOIN erp_branches b
       ON b.erp = 'a' AND b.branch_id = if(l.order_type = 'purchase', l.branch_id, h.destination_branch_id)
