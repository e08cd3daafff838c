-- uses: coded_order_lines
WITH trips AS (
    SELECT l.*, b.branch_code AS from_branch, l.branch_code AS to_branch
    FROM coded_order_lines l
    JOIN order_headers h USING (order_type, order_id)
    JOIN erp_branches b ON b.erp = 'a' AND b.branch_id = h.source_branch_id
    WHERE order_type = 'transfer' AND l.order_status IN ('received', 'done') AND b.branch_code <> l.branch_code
)
SELECT t.order_line_id, t.product_code, t.from_branch, t.to_branch, t.ordered_quantity::DOUBLE AS ordered_quantity,
       t.eta::DATE AS arrival_date, min(back.ordered_at::DATE - t.eta::DATE)::INT AS days_kept
FROM trips t
JOIN trips back ON back.product_code = t.product_code AND back.from_branch = t.to_branch
               AND back.to_branch = t.from_branch AND back.ordered_at >= t.eta
GROUP BY ALL
HAVING days_kept <= 30
