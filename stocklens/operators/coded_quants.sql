-- Every quant with its codes and the properties of its location.
SELECT q.quant_id, q.product_id, q.location_id, q.quantity, q.in_date,
       p.default_code AS product_code, b.branch_code, l.location_usage, l.is_transit_to,
       coalesce(l.is_transit_so OR l.is_transit_to, false) AS in_transit,
       list_filter([
           if(l.is_staging_adjustment AND l.location_usage = 'internal', 'adjustment', NULL),
           if(l.is_staging_combine, 'combine', NULL),
           if(l.is_staging_fg, 'fg', NULL),
           if(l.is_staging_po, 'po', NULL),
           if(l.is_staging_production, 'production', NULL),
           if(l.is_staging_qc, 'qc', NULL),
           if(l.is_staging_return, 'return', NULL),
           if(l.is_staging_rma, 'rma', NULL),
           if(l.is_staging_so, 'so', NULL),
           if(l.is_staging_to, 'to', NULL)
       ], lambda reason: reason IS NOT NULL) AS staging_reasons,
       len(staging_reasons) > 0 AS in_staging
FROM stock_quants q
LEFT JOIN erp_products p ON p.erp = 'a' AND p.product_id = q.product_id
LEFT JOIN stock_locations l ON l.erp = 'a' AND l.location_id = q.location_id
LEFT JOIN erp_branches b ON b.erp = 'a' AND b.branch_id = l.branch_id
