WITH RECURSIVE members(root_picking_id, origin, picking_id, depth) AS (
    SELECT p.picking_id, p.origin, p.picking_id, 0
    FROM stock_pickings p ANTI JOIN stock_pickings earlier ON earlier.picking_id = p.backorder_id
    UNION ALL
    SELECT root_picking_id, m.origin, p.picking_id, depth + 1
    FROM members m JOIN stock_pickings p ON p.backorder_id = m.picking_id
)
SELECT root_picking_id, members.origin, count(*) AS picking_count, max(depth) AS chain_depth,
       count(*) FILTER (coalesce(picking_state, '') NOT IN ('done', 'cancel')) AS open_pickings,
       min(date_done) FILTER (picking_state = 'done') AS first_done,
       max(date_done) FILTER (picking_state = 'done') AS last_done,
       (last_done::DATE - first_done::DATE)::INT AS span_days
FROM members JOIN stock_pickings USING (picking_id)
GROUP BY root_picking_id, members.origin
HAVING count(*) >= 2
