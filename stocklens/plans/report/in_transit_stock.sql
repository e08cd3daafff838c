-- uses: coded_quants
SELECT product_code, branch_code, sum(quantity)::DOUBLE AS transit_quantity
FROM coded_quants
WHERE in_transit
GROUP BY ALL
