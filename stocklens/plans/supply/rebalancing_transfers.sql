-- uses: keyed_stock, recent_sales
WITH gaps AS (
    SELECT product_code, branch_code, greatest(sales_stock, 0) - greatest(sold_60d, 0) AS surplus
    FROM keyed_stock FULL JOIN recent_sales USING (product_code, branch_code)
), queued AS (
    SELECT *, sum(abs(surplus)) OVER queue AS upto
    FROM gaps
    WINDOW queue AS (PARTITION BY product_code, sign(surplus) ORDER BY abs(surplus) DESC, branch_code)
)
SELECT product_code, g.branch_code AS from_branch, t.branch_code AS to_branch,
       (least(g.upto, t.upto) - greatest(g.upto - g.surplus, t.upto + t.surplus))::DOUBLE AS quantity
FROM queued g JOIN queued t USING (product_code)
WHERE g.surplus > 0 AND t.surplus < 0 AND quantity > 0
