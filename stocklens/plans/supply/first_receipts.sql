-- Every purchase order with the days to its eta and to its first receipt.
SELECT order_id, supplier_id, ordered_at, (eta::DATE - ordered_at::DATE)::INT AS planned_days,
       (min(date_done)::DATE - ordered_at::DATE)::INT AS actual_days
FROM order_headers
LEFT JOIN stock_pickings ON origin = order_name AND picking_state = 'done' AND date_done >= ordered_at
WHERE order_type = 'purchase'
GROUP BY order_id, supplier_id, ordered_at, eta
