-- uses: coded_quants
SELECT quant_id, product_code, branch_code, quantity::DOUBLE AS quantity, location_usage, in_transit, in_staging
FROM coded_quants
