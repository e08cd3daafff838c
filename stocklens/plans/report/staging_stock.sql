-- uses: coded_quants
SELECT product_code, branch_code, sum(quantity)::DOUBLE AS staging_quantity,
       (sum(quantity) FILTER (location_usage = 'internal'))::DOUBLE AS internal_quantity
FROM coded_quants
WHERE in_staging
GROUP BY ALL
