-- uses: transfer_arrivals
SELECT product_code, branch_code,
       max(a.last_to_date) FILTER (transfer_status = 'shipped') AS last_to_date,
       max(a.last_to_date) FILTER (transfer_status <> 'shipped') AS last_arrived_date
FROM transfer_arrivals a
WHERE transfer_status IN ('shipped', 'received', 'done')
GROUP BY ALL
