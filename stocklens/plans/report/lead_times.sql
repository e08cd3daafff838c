-- uses: last_purchase_date, last_sale_date
SELECT product_code, branch_code, last_po_date, last_so_date,
       (day(last_po_date) - day(last_so_date))::INT AS lead_time_so_po_in_day,
       coalesce((-lead_time_so_po_in_day)::VARCHAR, 'no po') AS lead_time_po_so_in_day,
       (last_po_date::DATE - last_so_date::DATE)::INT AS elapsed_days
FROM last_purchase_date FULL JOIN last_sale_date USING (product_code, branch_code)
WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
