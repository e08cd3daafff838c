-- Quantities are whole ten-thousandths until the last step. Day 0 is the first Monday.
WITH RECURSIVE demand AS (
    SELECT product_code, branch_code, invoice_date - DATE '2024-09-02' AS day,
           (sum(quantity_invoiced) * 10000)::HUGEINT AS wanted
    FROM invoice_lines
    WHERE product_code IS NOT NULL AND branch_code IS NOT NULL AND day BETWEEN -60 AND 363
    GROUP BY ALL
    HAVING wanted > 0
), targets AS (
    SELECT product_code, branch_code, cover_days, week,
           (sum(if(7 * week - day BETWEEN 1 AND 60, wanted, 0)) * cover_days + 599999) // 600000 * 10000 AS target,
           sum(if(day - 7 * week BETWEEN 0 AND 6, wanted, 0)) AS weekly
    FROM demand, (VALUES (30), (60), (90)) AS covers(cover_days), range(52) AS weeks(week)
    GROUP BY product_code, branch_code, cover_days, week
    HAVING max(day) >= 0
), mondays AS (
    SELECT product_code, branch_code, cover_days, week, weekly, target AS stock, 0::HUGEINT AS due, 0::HUGEINT AS ordered
    FROM targets
    WHERE week = 0
    UNION ALL
    SELECT t.product_code, t.branch_code, t.cover_days, t.week, t.weekly, greatest(stock - m.weekly, 0) + due, ordered,
           greatest(target - greatest(stock - m.weekly, 0) - due - ordered, 0)
    FROM mondays m
    JOIN targets t ON t.product_code = m.product_code AND t.branch_code = m.branch_code
                  AND t.cover_days = m.cover_days AND t.week = m.week + 1
), days AS (
    SELECT *, sum(coalesce(wanted, 0)) OVER (PARTITION BY product_code, branch_code, cover_days, week ORDER BY day) AS so_far
    FROM (SELECT *, 7 * week + unnest(range(7)) AS day FROM mondays)
    LEFT JOIN demand USING (product_code, branch_code, day)
)
SELECT product_code, branch_code, cover_days, sum(wanted) / 10000 AS demand_quantity,
       sum(if(day % 7 = 6, greatest(so_far - stock, 0), 0)) / 10000 AS lost_quantity,
       (count(wanted) FILTER (so_far > stock))::INT AS short_days,
       (count(*) FILTER (day % 7 = 0 AND ordered > 0))::INT AS order_count,
       sum(greatest(stock - so_far, 0)) / 10000 / 364 AS average_stock
FROM days
GROUP BY ALL
