WITH {{FACT}},
r AS (
  SELECT f.household_id, f.month, f.category, coalesce(a.spend_class, 'Mixed') AS spend_class, f.outflow_v AS v
  FROM flows f LEFT JOIN allowed_categories a ON a.category = f.category WHERE f.outflow_v IS NOT NULL
),
pc AS (SELECT household_id, month, spend_class, category, sum(v) AS cat FROM r WHERE spend_class <> 'Income' GROUP BY ALL),
m AS (
  SELECT household_id, month, spend_class, CAST(sum(cat) AS DECIMAL(18,2)) AS amount,
         arg_min(category, (-cat, category)) AS top_category
  FROM pc GROUP BY ALL
),
w AS (
  SELECT *, 100.0 * CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY household_id, month) AS DOUBLE), 0) AS share_pct,
         avg(CAST(amount AS DOUBLE)) OVER (g ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3,
         avg(CAST(amount AS DOUBLE)) OVER (g ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior3
  FROM m WINDOW g AS (PARTITION BY household_id, spend_class ORDER BY month)
)
SELECT household_id, month, spend_class, amount, share_pct, avg3,
       CASE WHEN prior3 <> 0 THEN 100.0 * (CAST(amount AS DOUBLE) - prior3) / prior3 END AS variance_pct,
       CASE WHEN CAST(amount AS DOUBLE) > avg3 * 1.15 THEN 'high' WHEN CAST(amount AS DOUBLE) > avg3 * 1.05 THEN 'elevated'
            WHEN CAST(amount AS DOUBLE) < avg3 * 0.95 THEN 'low' ELSE 'normal' END AS band,
       top_category
FROM w
