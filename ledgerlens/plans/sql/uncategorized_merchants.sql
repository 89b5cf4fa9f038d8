WITH {{FACT}},
r AS (
  SELECT household_id, memo, regexp_replace(upper(memo), '[^\p{L}]', '', 'g') AS merchant_key, abs(transaction_amount) AS v
  FROM fact WHERE category = 'Uncategorized' AND transaction_amount < 0
),
pm AS (SELECT household_id, merchant_key, memo, count(*) AS n, sum(v) AS s FROM r GROUP BY ALL),
g AS (
  SELECT household_id, merchant_key, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(s) AS DECIMAL(18,2)) AS total,
         arg_min(memo, (-n, memo)) AS display
  FROM pm GROUP BY ALL
),
hh AS (SELECT household_id, sum(v) AS hh FROM r GROUP BY household_id)
SELECT g.household_id, merchant_key,
       regexp_replace(regexp_replace(display, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[email]', 'g'),
                      '[0-9]{4,}', '####', 'g') AS display_name,
       rows, total, 100.0 * CAST(total AS DOUBLE) / nullif(CAST(hh AS DOUBLE), 0) AS share_pct,
       CASE WHEN total >= 1000 THEN 'high' WHEN total >= 500 THEN 'medium' WHEN total >= 100 THEN 'low'
            ELSE 'minimal' END AS priority
FROM g JOIN hh USING (household_id)
WHERE rows >= 2 OR total >= 100
