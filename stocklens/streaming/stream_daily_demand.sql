-- uses: aged_lines
SELECT branch_code, invoice_date, count(*) AS line_count, sum(greatest(units, 0))::DOUBLE AS sold_quantity,
       sum(greatest(-units, 0))::DOUBLE AS returned_quantity,
       count(*) FILTER (loaded_at::DATE > invoice_date) AS late_lines
FROM (SELECT DISTINCT ON (line_id) * FROM aged_lines)
WHERE invoice_date IS NOT NULL
GROUP BY ALL
