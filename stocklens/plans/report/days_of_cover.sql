-- uses: sales_velocity
WITH rated AS (
    SELECT s.product AS product_code, s.branch AS branch_code, s.stock_view,
           coalesce(s.physical, 0)::DOUBLE AS physical_stock, coalesce(s.available_spot, 0)::DOUBLE AS sales_stock,
           coalesce(v.avg_day_60, 0) AS avg_day_60
    FROM stock_balances s
    LEFT JOIN sales_velocity v ON v.product_code = s.product AND v.branch_code = s.branch
)
SELECT *, if(avg_day_60 = 0, NULL, physical_stock / avg_day_60) AS day_of_inventory,
       if(avg_day_60 = 0, NULL, sales_stock / avg_day_60) AS day_of_supply,
       coalesce(day_of_supply, 9999999) AS day_of_supply_with_overflow
FROM rated
