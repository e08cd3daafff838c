WITH pointers(link_name, target, scope, value) AS (
    SELECT 'stock_quants.product_id', 'products', 'a', product_id::VARCHAR FROM stock_quants
    UNION ALL SELECT 'stock_quants.location_id', 'locations', 'a', location_id::VARCHAR FROM stock_quants
    UNION ALL SELECT 'stock_moves.product_id', 'products', 'b', product_id::VARCHAR FROM stock_moves
    UNION ALL SELECT 'stock_moves.location_id', 'locations', 'b', location_id::VARCHAR FROM stock_moves
    UNION ALL SELECT 'stock_moves.location_dest_id', 'locations', 'b', location_dest_id::VARCHAR FROM stock_moves
    UNION ALL SELECT 'order_lines.product_id', 'products', 'a', product_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'order_lines.order_id', 'orders', order_type, order_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'stock_locations.branch_id', 'branches', erp, branch_id::VARCHAR FROM stock_locations
    UNION ALL SELECT 'invoice_lines.product_code', 'master', '', product_code FROM invoice_lines
    UNION ALL SELECT 'open_purchases.product_code', 'master', '', product_code FROM open_purchases
    UNION ALL SELECT 'stock_balances.product', 'master', '', product FROM stock_balances
), candidates(target, scope, value) AS (
    SELECT 'products', erp, product_id::VARCHAR FROM erp_products
    UNION ALL SELECT 'locations', erp, location_id::VARCHAR FROM stock_locations
    UNION ALL SELECT 'branches', erp, branch_id::VARCHAR FROM erp_branches
    UNION ALL SELECT 'orders', order_type, order_id::VARCHAR FROM order_headers
    UNION ALL SELECT 'master', '', default_code FROM product_master
), links AS (
    SELECT unnest([
        'stock_quants.product_id', 'stock_quants.location_id', 'stock_moves.product_id', 'stock_moves.location_id',
        'stock_moves.location_dest_id', 'order_lines.product_id', 'order_lines.order_id', 'stock_locations.branch_id',
        'invoice_lines.product_code', 'open_purchases.product_code', 'stock_balances.product'
    ]) AS link_name
)
SELECT link_name, count(target) AS checked_rows, count(target) - count(value) AS null_rows,
       count(value) - count(matches) AS orphan_rows, count(*) FILTER (matches > 1) AS ambiguous_rows
FROM links
LEFT JOIN pointers USING (link_name)
LEFT JOIN (SELECT *, count(*) AS matches FROM candidates GROUP BY ALL) USING (target, scope, value)
GROUP BY ALL
