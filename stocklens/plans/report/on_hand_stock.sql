SELECT product AS product_code, branch AS branch_code, stock_view,
       physical::DOUBLE AS physical_stock, available_spot::DOUBLE AS sales_stock
FROM stock_balances
