WITH counted AS (
    FROM stock_moves WHERE move_state = 'done' AND COLUMNS('_id$|quantity') IS NOT NULL
), postings(product_id, location_id, change) AS (
    SELECT product_id, location_dest_id, quantity FROM counted
    UNION ALL
    SELECT product_id, location_id, -quantity FROM counted
)
SELECT product_id, location_id, sum(change)::DOUBLE AS balance FROM postings GROUP BY ALL HAVING sum(change) <> 0
