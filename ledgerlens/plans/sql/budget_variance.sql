WITH {{FACT}},
s AS (SELECT * FROM mbs),
long AS (
  SELECT household_id, budget_month, metric, actual,
         avg(CAST(actual AS DOUBLE)) OVER (PARTITION BY household_id, metric ORDER BY budget_month
                                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS target
  FROM (
    SELECT household_id, budget_month, 'income' AS metric, total_income AS actual FROM s UNION ALL
    SELECT household_id, budget_month, 'expenses', total_expenses FROM s UNION ALL
    SELECT household_id, budget_month, 'mortgage', mortgage_expenses FROM s UNION ALL
    SELECT household_id, budget_month, 'household', household_expenses FROM s UNION ALL
    SELECT household_id, budget_month, 'food', food_expenses FROM s UNION ALL
    SELECT household_id, budget_month, 'family', family_expenses FROM s)
),
v AS (
  SELECT *, CAST(actual AS DOUBLE) - target AS delta,
         CASE WHEN target > 0 THEN 100.0 * (CAST(actual AS DOUBLE) - target) / target ELSE 0.0 END AS variance_pct
  FROM long WHERE budget_month < CAST(date_trunc('month', (SELECT d FROM as_of)) AS DATE)
)
SELECT household_id, budget_month, metric, actual, target, delta, variance_pct,
       CASE WHEN variance_pct > 10 THEN 'over' WHEN variance_pct < -10 THEN 'under' ELSE 'on_track' END AS status
FROM v
