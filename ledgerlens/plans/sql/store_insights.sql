WITH {{FACT}},
{{CTE:grocery_ctes}},
r AS (
  SELECT *, row_number() OVER (PARTITION BY household_id, month ORDER BY spend DESC, store) AS rk FROM store_spend
),
m AS (
  SELECT household_id, month, max(store) FILTER (WHERE rk = 1) AS primary_store,
         max(store) FILTER (WHERE rk = 2) AS secondary_store, CAST(sum(spend) AS DECIMAL(18,2)) AS total
  FROM r GROUP BY ALL
),
j AS (
  SELECT m.*,
         CASE WHEN p.total <> 0 THEN 100.0 * (CAST(m.total AS DOUBLE) - CAST(p.total AS DOUBLE)) / CAST(p.total AS DOUBLE) END AS mom_pct,
         CASE WHEN y.total <> 0 THEN 100.0 * (CAST(m.total AS DOUBLE) - CAST(y.total AS DOUBLE)) / CAST(y.total AS DOUBLE) END AS yoy_pct
  FROM m LEFT JOIN m p ON p.household_id = m.household_id AND p.month + INTERVAL 1 MONTH = m.month
         LEFT JOIN m y ON y.household_id = m.household_id AND y.month + INTERVAL 12 MONTH = m.month
)
SELECT household_id, month, primary_store, secondary_store, total, mom_pct, yoy_pct,
       CASE WHEN abs(yoy_pct) >= 20 THEN 'major' WHEN abs(yoy_pct) >= 10 THEN 'notable' ELSE 'stable' END AS yoy_band,
       CASE WHEN abs(mom_pct) >= 25 THEN 'major' WHEN abs(mom_pct) >= 15 THEN 'notable' ELSE 'stable' END AS mom_band
FROM j
