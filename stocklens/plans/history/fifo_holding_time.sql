-- uses: exact_ledger
WITH lots AS (
    SELECT *, sum(came) OVER by_date AS in_end, sum(went) OVER by_date AS out_end,
           sum(went) OVER (PARTITION BY product_code, branch_code) AS out_total
    FROM exact_ledger
    WINDOW by_date AS (PARTITION BY product_code, branch_code ORDER BY ledger_date)
), pairs AS (
    SELECT product_code, branch_code, greatest(o.ledger_date - i.ledger_date, 0) AS held,
           least(i.in_end, o.out_end) - greatest(i.in_end - i.came, o.out_end - o.went) AS units
    FROM lots i JOIN lots o USING (product_code, branch_code)
    WHERE i.came > 0 AND o.went > 0
), matches AS (
    SELECT product_code, branch_code, sum(units) AS matched, sum(units * held) AS unit_days
    FROM pairs
    WHERE units > 0
    GROUP BY ALL
)
SELECT product_code, branch_code, coalesce(matched, 0)::DOUBLE AS matched_quantity,
       unit_days::DOUBLE / matched::DOUBLE AS average_holding_days,
       (sum(came) - coalesce(matched, 0))::DOUBLE AS remaining_quantity,
       (sum(went) - coalesce(matched, 0))::DOUBLE AS uncovered_quantity,
       min(ledger_date) FILTER (in_end > out_total) AS oldest_remaining_date
FROM lots LEFT JOIN matches USING (product_code, branch_code)
GROUP BY product_code, branch_code, matched, unit_days
