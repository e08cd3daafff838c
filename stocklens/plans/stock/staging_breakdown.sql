-- uses: coded_quants
SELECT branch_code, staging_reason, count(*) AS quant_count, count(DISTINCT product_id) AS product_ids,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity, min(in_date) AS oldest_in_date
FROM (SELECT *, unnest(staging_reasons) AS staging_reason FROM coded_quants)
GROUP BY ALL
