WITH {{FACT}},
p AS (SELECT d, CAST(date_trunc('month', d) AS DATE) AS start, CAST(date_trunc('week', d) AS DATE) AS wk FROM as_of),
b AS (
  SELECT household_id, arg_max(avg3_expenses, budget_month) AS monthly_budget FROM mbs
  WHERE budget_month < (SELECT start FROM p) GROUP BY household_id
),
o AS (
  SELECT household_id,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE transaction_date >= (SELECT wk FROM p)), 0) AS DECIMAL(18,2)) AS wtd_outflow,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE transaction_date >= (SELECT start FROM p)), 0) AS DECIMAL(18,2)) AS mtd_outflow
  FROM flows WHERE outflow_v IS NOT NULL AND transaction_date >= least((SELECT start FROM p), (SELECT wk FROM p))
    AND transaction_date <= (SELECT d FROM p)
  GROUP BY household_id
),
j AS (
  SELECT h.household_id, b.monthly_budget, b.monthly_budget / 4.33 AS weekly_budget,
         b.monthly_budget / day(last_day((SELECT d FROM p))) AS daily_budget,
         coalesce(o.wtd_outflow, CAST(0 AS DECIMAL(18,2))) AS wtd_outflow,
         coalesce(o.mtd_outflow, CAST(0 AS DECIMAL(18,2))) AS mtd_outflow
  FROM (SELECT DISTINCT household_id FROM fact) h LEFT JOIN b USING (household_id) LEFT JOIN o USING (household_id)
),
k AS (SELECT *, CAST(mtd_outflow AS DOUBLE) / nullif(daily_budget * day((SELECT d FROM p)), 0) AS pace_ratio FROM j)
SELECT household_id, monthly_budget, weekly_budget, daily_budget, wtd_outflow, mtd_outflow, pace_ratio,
       CASE WHEN pace_ratio > 1.1 THEN 'over' WHEN pace_ratio < 0.9 THEN 'under' ELSE 'on_track' END AS status,
       monthly_budget - CAST(mtd_outflow AS DOUBLE) AS allowance_left
FROM k
