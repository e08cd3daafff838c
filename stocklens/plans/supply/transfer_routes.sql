WITH RECURSIVE trips AS (
    SELECT s.branch_code AS from_branch, d.branch_code AS to_branch,
           (epoch_us(eta) - epoch_us(ordered_at) + 3599999999) // 3600000000 AS duration
    FROM order_headers
    JOIN erp_branches s ON s.erp = 'a' AND s.branch_id = source_branch_id
    JOIN erp_branches d ON d.erp = 'a' AND d.branch_id = destination_branch_id
    WHERE order_type = 'transfer' AND order_status IN ('received', 'done') AND eta > ordered_at
      AND s.branch_code <> d.branch_code
), lanes AS (
    SELECT from_branch, to_branch, list(duration ORDER BY duration)[(count(*) + 1) // 2] AS direct_hours
    FROM trips
    GROUP BY from_branch, to_branch
), walks(from_branch, to_branch, total_hours, legs) AS (
    -- The fastest walk of each length, up to the number of branches.
    SELECT *, 1 FROM lanes
    UNION ALL
    SELECT w.from_branch, l.to_branch, min(total_hours + direct_hours), legs + 1
    FROM walks w JOIN lanes l ON l.from_branch = w.to_branch
    WHERE legs < (SELECT count(DISTINCT from_branch) FROM lanes)
    GROUP BY w.from_branch, l.to_branch, legs
)
SELECT *
FROM walks LEFT JOIN lanes USING (from_branch, to_branch)
WHERE from_branch <> to_branch
QUALIFY row_number() OVER (PARTITION BY from_branch, to_branch ORDER BY total_hours, legs) = 1
