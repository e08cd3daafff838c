-- uses: keyed_lines
WITH daily AS (
    SELECT product_code, branch_code, invoice_date, (sum(units) * 10000)::HUGEINT AS ticks
    FROM keyed_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT *, count(*) FILTER (ticks > 0) OVER prior AS selling_days, sum(ticks) OVER prior AS total,
           sum(ticks * ticks) OVER prior AS squares
    FROM daily
    WINDOW prior AS (
        PARTITION BY product_code, branch_code ORDER BY invoice_date
        RANGE BETWEEN INTERVAL 60 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT product_code, branch_code, invoice_date, ticks::DOUBLE / 10000 AS quantity,
       total::DOUBLE / 10000 / 60 AS prior_mean, sqrt(60 * squares - total * total) / 10000 / 60 AS prior_stddev
FROM history
WHERE selling_days >= 10 AND 60 * ticks > total
  AND (60 * ticks - total) * (60 * ticks - total) > 16 * (60 * squares - total * total)
