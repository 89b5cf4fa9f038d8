WITH {{FACT}},
m AS (
  SELECT household_id, category, subcategory, month, CAST(sum(outflow_v) AS DECIMAL(18,2)) AS amount
  FROM flows WHERE outflow_v IS NOT NULL GROUP BY ALL
),
w AS (
  SELECT *, lag(amount) OVER g AS prev_amount,
         avg(CAST(amount AS DOUBLE)) OVER (g ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
  FROM m WINDOW g AS (PARTITION BY household_id, category, subcategory ORDER BY month)
)
SELECT w.household_id, w.month, w.category, w.subcategory, w.amount, w.prev_amount, w.avg3, y.amount AS yoy_amount,
       CASE WHEN CAST(w.amount AS DOUBLE) > 1.5 * w.avg3 THEN 'spike' WHEN w.amount > 2 * w.prev_amount THEN 'doubled'
            WHEN w.category = 'Uncategorized' AND w.amount > 1000 THEN 'uncategorised' END AS flag
FROM w LEFT JOIN m y ON y.household_id = w.household_id AND y.category = w.category AND y.subcategory = w.subcategory
 AND y.month + INTERVAL 12 MONTH = w.month
