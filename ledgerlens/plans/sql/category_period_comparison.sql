WITH {{FACT}},
closed AS (
  SELECT household_id, max(month) AS m FROM fact, as_of
  WHERE transaction_date < date_trunc('month', as_of.d) GROUP BY household_id
),
r AS (
  SELECT f.household_id, f.category, f.spend_v,
         (year(c.m) - year(f.month)) * 12 + month(c.m) - month(f.month) AS lag
  FROM flows f JOIN closed c USING (household_id) WHERE spend_v IS NOT NULL
),
agg AS (
  SELECT household_id, category,
    CAST(coalesce(sum(spend_v) FILTER (WHERE lag = 0), 0) AS DECIMAL(18,2)) AS last_month,
    CAST(coalesce(sum(spend_v) FILTER (WHERE lag = 1), 0) AS DECIMAL(18,2)) AS prev_month,
    CAST(coalesce(sum(spend_v) FILTER (WHERE lag BETWEEN 0 AND 2), 0) AS DOUBLE) / 3 AS last3_avg,
    CAST(coalesce(sum(spend_v) FILTER (WHERE lag BETWEEN 3 AND 5), 0) AS DOUBLE) / 3 AS prev3_avg
  FROM r WHERE lag BETWEEN 0 AND 5 GROUP BY ALL
),
g AS (
  SELECT c.household_id, a.category, a.display_order,
         coalesce(x.last_month, 0) AS last_month, coalesce(x.prev_month, 0) AS prev_month,
         coalesce(x.last3_avg, 0.0) AS last3_avg, coalesce(x.prev3_avg, 0.0) AS prev3_avg
  FROM closed c CROSS JOIN allowed_categories a
  LEFT JOIN agg x ON x.household_id = c.household_id AND x.category = a.category
)
SELECT household_id, category, CAST(last_month AS DECIMAL(18,2)) AS last_month,
       CAST(prev_month AS DECIMAL(18,2)) AS prev_month, last3_avg, prev3_avg,
       CASE WHEN prev_month <> 0 THEN 100.0 * CAST(last_month - prev_month AS DOUBLE) / CAST(prev_month AS DOUBLE) END AS change_pct,
       CASE WHEN sum(last_month) OVER (PARTITION BY household_id) <> 0 THEN
         100.0 * CAST(last_month AS DOUBLE) / CAST(sum(last_month) OVER (PARTITION BY household_id) AS DOUBLE) END AS share_pct,
       CAST(row_number() OVER (PARTITION BY household_id ORDER BY last_month DESC, display_order) AS INT) AS rank
FROM g
