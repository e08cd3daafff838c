WITH RECURSIVE tree AS (
    SELECT location_id, parent_id FROM stock_locations WHERE erp = 'a'
), subtrees(top, member) AS (
    SELECT location_id, location_id FROM tree
    UNION
    SELECT top, location_id FROM subtrees JOIN tree ON parent_id = member
), ancestors AS (
    SELECT member AS top, (count(*) - 1)::INT AS ancestor_count FROM subtrees GROUP BY member
)
SELECT top AS location_id, ancestor_count, count(DISTINCT member) AS subtree_locations,
       count(quant_id) AS quant_count, count(DISTINCT product_id) AS product_ids,
       coalesce(sum(q.quantity), 0)::DOUBLE AS quantity
FROM subtrees
JOIN ancestors USING (top)
LEFT JOIN stock_quants q ON q.location_id = member
GROUP BY top, ancestor_count
