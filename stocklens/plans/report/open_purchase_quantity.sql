SELECT product_code, branch_code, purchase_quantity_po::DOUBLE AS purchase_quantity_po FROM open_purchases
