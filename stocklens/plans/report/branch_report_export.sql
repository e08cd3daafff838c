-- uses: inventory_report
SELECT branch_code, count(*) AS report_rows, min(row_number) AS first_row, max(row_number) AS last_row,
       sum(physical_stock_quantity::DECIMAL(38, 4))::DOUBLE AS physical_quantity,
       coalesce(sum(length(product_name)), 0)::BIGINT AS name_characters,
       count(*) - count(product_name) AS unnamed_rows
FROM inventory_report
GROUP BY ALL
