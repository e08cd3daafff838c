-- uses: aged_lines
SELECT product_code, branch_code,
       sum(if(age BETWEEN 1 AND 7, units, 0))::DOUBLE / 7 AS avg_day_7,
       sum(if(age BETWEEN 1 AND 14, units, 0))::DOUBLE / 14 AS avg_day_14,
       sum(if(age BETWEEN 1 AND 30, units, 0))::DOUBLE / 30 AS avg_day_30,
       sum(if(age BETWEEN 1 AND 60, units, 0))::DOUBLE / 60 AS avg_day_60,
       sum(if(age BETWEEN 1 AND 90, units, 0))::DOUBLE / 90 AS avg_day_90,
       sum(if(age BETWEEN 1 AND 180, units, 0))::DOUBLE / 180 AS avg_day_180
FROM aged_lines
GROUP BY ALL
