-- Invoice lines with their age in days on the default report date, and 0 for a null quantity.
SELECT *, DATE '2025-09-01' - invoice_date AS age, coalesce(quantity_invoiced, 0) AS units
FROM invoice_lines
