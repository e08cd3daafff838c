-- uses: keyed_lines
WITH weekly AS (
    SELECT product_code, branch_code, date_trunc('week', invoice_date), (sum(units) * 10000)::HUGEINT AS ticks
    FROM keyed_lines
    WHERE invoice_date BETWEEN DATE '2024-09-02' AND DATE '2025-08-31'
    GROUP BY ALL
), moments AS (
    SELECT product_code, branch_code, count(*) AS n, sum(ticks) * sum(ticks) AS squared_total,
           count(*) * sum(ticks * ticks) - sum(ticks) * sum(ticks) AS scatter
    FROM weekly
    WHERE ticks > 0
    GROUP BY ALL
)
SELECT product_code, branch_code, n::INT AS demand_weeks, 52 / n AS average_interval,
       scatter::DOUBLE / squared_total::DOUBLE AS squared_variation,
       if(100 * scatter < 49 * squared_total,
          if(n >= 40, 'smooth', 'intermittent'), if(n >= 40, 'erratic', 'lumpy')) AS demand_pattern
FROM moments
