SELECT default_code AS product_code, product_category, sub_category, replace(product_name, '"', '') AS product_name
FROM product_master
