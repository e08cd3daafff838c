-- uses: coded_moves, product_facts
WITH counted AS (
    FROM coded_moves
    WHERE move_state = 'done' AND move_date < TIMESTAMP '2025-09-01' AND quantity > 0 AND product_code IS NOT NULL
      AND from_branch IS DISTINCT FROM to_branch
), sides(product_code, branch_code, move_date, signed, other_id, other_branch) AS (
    SELECT product_code, to_branch, move_date, quantity, location_id, from_branch FROM counted
    UNION ALL
    SELECT product_code, from_branch, move_date, -quantity, location_dest_id, to_branch FROM counted
), valued AS (
    SELECT branch_code, product_category, date_trunc('month', move_date)::DATE AS moved_in, unit_cost,
           signed::DECIMAL(19, 4) * coalesce(unit_cost, 0) AS value,
           CASE WHEN other_id = 8 THEN 'purchase' WHEN other_id = 9 THEN 'sale'
                WHEN other_branch IS NOT NULL THEN 'transfer' WHEN location_usage = 'inventory' THEN 'loss'
                ELSE 'other' END AS heading
    FROM sides
    LEFT JOIN product_facts USING (product_code)
    LEFT JOIN stock_locations ON erp = 'b' AND location_id = other_id
    WHERE branch_code IS NOT NULL
), months AS (
    SELECT branch_code AS branch, product_category AS category,
           unnest(generate_series(min(moved_in), DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM valued
    GROUP BY branch_code, product_category
)
SELECT branch_code, product_category, month_start, sum(if(moved_in < month_start, value, 0))::DOUBLE AS opening_value,
       sum(if(moved_in = month_start AND heading = 'purchase', value, 0))::DOUBLE AS purchase_value,
       sum(if(moved_in = month_start AND heading = 'sale', value, 0))::DOUBLE AS sale_value,
       sum(if(moved_in = month_start AND heading = 'transfer', value, 0))::DOUBLE AS transfer_value,
       sum(if(moved_in = month_start AND heading = 'loss', value, 0))::DOUBLE AS loss_value,
       sum(if(moved_in = month_start AND heading = 'other', value, 0))::DOUBLE AS other_value,
       sum(value)::DOUBLE AS closing_value,
       count(*) FILTER (moved_in = month_start AND unit_cost IS NULL) AS uncosted_moves
FROM months
JOIN valued ON branch_code = branch AND product_category IS NOT DISTINCT FROM category AND moved_in <= month_start
GROUP BY branch_code, product_category, month_start
