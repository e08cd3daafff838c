-- uses: inventory_report, last_transfer_date
WITH shown AS (
    SELECT DISTINCT product_code, branch_code, last_purchase_order_date AS purchased, last_sale_order_date AS sold,
           lead_time_so_po_in_day AS lead_time, staging_quantity AS staged
    FROM inventory_report
), leaving AS (
    SELECT product_code, branch_code FROM shown
    EXCEPT SELECT product, branch FROM stock_balances
    EXCEPT SELECT product_code, branch_code FROM open_purchases
    EXCEPT SELECT product_code, branch_code FROM invoice_lines
    EXCEPT SELECT product_code, branch_code FROM coded_quants
           WHERE in_transit OR (in_staging AND location_usage = 'internal' AND starts_with(product_code, 'P'))
), really_purchased AS (
    SELECT product_code, branch_code, max(last_po_date) AS real_purchase
    FROM (FROM last_receipt_from_orders UNION ALL FROM last_receipt_from_moves)
    GROUP BY ALL
), really_sold AS (
    SELECT product_code, branch_code, max(last_so_date) AS real_sale
    FROM (FROM last_sale_from_invoices UNION ALL FROM last_sale_from_moves)
    GROUP BY ALL
), held AS (
    SELECT product_code, branch_code, count(*) AS balance_rows FROM on_hand_stock GROUP BY ALL
)
SELECT branch_code, count(*) AS report_keys, count(last_arrived_date) AS arrived_transfers,
       count(*) FILTER (lead_time <> purchased::DATE - sold::DATE) AS elapsed_lead_times,
       count(*) FILTER (staged <> coalesce(internal_quantity, 0) OR EXISTS (
           FROM leaving
           WHERE leaving.product_code = shown.product_code AND leaving.branch_code IS NOT DISTINCT FROM shown.branch_code
       )) AS internal_staging,
       count(*) FILTER (purchased IS NULL AND real_purchase IS NOT NULL OR sold IS NULL AND real_sale IS NOT NULL)
           AS ignore_null_dates,
       count(*) FILTER (balance_rows > 1) AS sum_on_hand
FROM shown
LEFT JOIN last_transfer_date USING (product_code, branch_code)
LEFT JOIN staging_stock USING (product_code, branch_code)
LEFT JOIN really_purchased USING (product_code, branch_code)
LEFT JOIN really_sold USING (product_code, branch_code)
LEFT JOIN held USING (product_code, branch_code)
GROUP BY ALL
