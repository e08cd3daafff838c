-- uses: keyed_stock, recent_sales
WITH stocked AS (
    SELECT branch_code, product_code, sales_stock AS stock, coalesce(sold_60d, 0) AS sold,
           if(sold > 0, (stock * 600000)::HUGEINT // (sold * 10000)::HUGEINT, 9999999)::BIGINT AS supply_days
    FROM keyed_stock LEFT JOIN recent_sales USING (product_code, branch_code)
    WHERE sales_stock > 0
)
SELECT branch_code, product_code, stock::DOUBLE AS sales_stock, sold::DOUBLE AS sold_60d, supply_days,
       row_number() OVER (PARTITION BY branch_code ORDER BY supply_days DESC, stock DESC, product_code) AS slow_rank
FROM stocked
