-- uses: lead_times, last_transfer_date
SELECT product_code, branch_code, last_po_date, last_so_date, last_arrived_date,
       if(last_po_date > last_so_date AND last_arrived_date > last_so_date, 'new stock', 'old stock') AS stock_condition
FROM lead_times FULL JOIN last_transfer_date USING (product_code, branch_code)
WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
