-- Every move with its product code and the branch codes of both ends.
WITH places AS (
    SELECT location_id, branch_code FROM stock_locations JOIN erp_branches USING (erp, branch_id) WHERE erp = 'b'
)
SELECT m.*, p.default_code AS product_code, leaving.branch_code AS from_branch, arriving.branch_code AS to_branch
FROM stock_moves m
LEFT JOIN erp_products p ON p.erp = 'b' AND p.product_id = m.product_id
LEFT JOIN places leaving ON leaving.location_id = m.location_id
LEFT JOIN places arriving ON arriving.location_id = m.location_dest_id
