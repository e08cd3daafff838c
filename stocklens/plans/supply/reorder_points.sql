-- uses: keyed_lines, keyed_stock, coded_order_lines
WITH daily AS (
    SELECT product_code, branch_code, age, sum(units) AS units FROM keyed_lines WHERE age BETWEEN 1 AND 90 GROUP BY ALL
), demand AS (
    SELECT product_code, branch_code, sum(units)::DOUBLE / 90 AS daily_mean,
           stddev_samp(coalesce(units, 0)) AS daily_stddev
    FROM (SELECT *, unnest(range(1, 91)) AS age FROM (SELECT DISTINCT product_code, branch_code FROM daily))
    LEFT JOIN daily USING (product_code, branch_code, age)
    GROUP BY ALL
), planned AS (
    SELECT product_code, avg(epoch_us(eta) - epoch_us(ordered_at)) / 86400000000 AS mean_days
    FROM coded_order_lines
    WHERE order_type = 'purchase' AND eta > ordered_at
    GROUP BY ALL
), ordered AS (
    SELECT product_code, branch_code, sum(purchase_quantity_po) AS on_order FROM open_purchases GROUP BY ALL
)
SELECT product_code, branch_code, daily_mean, daily_stddev, coalesce(mean_days, 14) AS lead_days,
       1.645 * daily_stddev * sqrt(lead_days) AS safety_stock, daily_mean * lead_days + safety_stock AS reorder_point,
       (coalesce(sales_stock, 0) + coalesce(on_order, 0))::DOUBLE AS inventory_position,
       inventory_position < reorder_point AS reorder_now
FROM demand
LEFT JOIN planned USING (product_code)
LEFT JOIN keyed_stock USING (product_code, branch_code)
LEFT JOIN ordered USING (product_code, branch_code)
WHERE daily_mean > 0
