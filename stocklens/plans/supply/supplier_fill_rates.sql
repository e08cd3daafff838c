-- uses: coded_order_lines
WITH filled AS (
    SELECT supplier_id, order_id, ordered_quantity AS ordered,
           least(greatest(received_quantity, 0), ordered_quantity) AS delivered
    FROM coded_order_lines
    WHERE order_type = 'purchase' AND order_status = 'done' AND supplier_id IS NOT NULL AND ordered_quantity > 0
)
SELECT supplier_id, count(DISTINCT order_id) AS finished_orders,
       finished_orders - count(DISTINCT order_id) FILTER (delivered < ordered) AS complete_orders,
       sum(ordered)::DOUBLE AS ordered_quantity, sum(ordered - delivered)::DOUBLE AS missing_quantity,
       sum(delivered)::DOUBLE / sum(ordered)::DOUBLE AS fill_rate
FROM filled
GROUP BY supplier_id
