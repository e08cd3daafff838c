WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY erp, product_id) AS id,
           translate(trim(default_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_code
    FROM erp_products
), links(id, other) AS (
    SELECT a.id, b.id FROM records a JOIN records b USING (normal_code) WHERE normal_code <> ''
    UNION
    SELECT a.id, b.id FROM records a JOIN records b USING (barcode) WHERE barcode <> ''
), reached(id, other) AS (
    SELECT id, id FROM records
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT own.erp, own.product_id, arg_min(mate.erp, mate.id) AS lead_erp,
       arg_min(mate.product_id, mate.id) AS lead_product_id, count(*) AS cluster_size,
       count(DISTINCT mate.default_code) AS code_spellings
FROM reached JOIN records own ON own.id = reached.id JOIN records mate ON mate.id = reached.other
GROUP BY ALL
