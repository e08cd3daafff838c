WITH unmatched AS (
    SELECT product_code, count(*) AS line_count, coalesce(sum(quantity_invoiced), 0)::DOUBLE AS quantity
    FROM invoice_lines ANTI JOIN product_master ON default_code = product_code
    WHERE product_code IS NOT NULL
    GROUP BY ALL
), spellings AS (
    SELECT code, in_master,
           translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal
    FROM (SELECT default_code, true FROM product_master
          UNION SELECT product_code, false FROM unmatched) t(code, in_master)
)
SELECT product_code, line_count, quantity, if(count(meant.code) = 1, min(meant.code), NULL) AS suggested_code
FROM unmatched
JOIN spellings typed ON typed.code = product_code
LEFT JOIN (FROM spellings WHERE in_master AND normal <> '') meant ON meant.normal = typed.normal
GROUP BY product_code, line_count, quantity
