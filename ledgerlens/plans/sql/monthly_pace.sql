WITH {{FACT}},
p AS (
  SELECT d, CAST(date_trunc('month', d) AS DATE) AS start,
         CAST(date_trunc('month', d) - INTERVAL 6 MONTH AS DATE) AS base_start FROM as_of
),
r AS (
  SELECT f.household_id, f.transaction_date, abs(f.transaction_amount) AS v FROM fact f, p
  WHERE f.transaction_amount < 0 AND NOT coalesce(f.is_internal_transfer, false)
    AND f.transaction_date >= p.base_start AND f.transaction_date <= p.d
),
a AS (
  SELECT household_id, sum(v) FILTER (WHERE transaction_date >= (SELECT start FROM p)) AS mtd,
         sum(v) FILTER (WHERE transaction_date < (SELECT start FROM p)) AS base
  FROM r GROUP BY household_id
),
j AS (
  SELECT h.household_id, (SELECT d FROM p) AS as_of,
         CAST(coalesce(a.mtd, 0) AS DECIMAL(18,2)) AS mtd_spend,
         CAST(coalesce(a.mtd, 0) AS DOUBLE) / day((SELECT d FROM p)) AS daily_burn,
         CAST(coalesce(a.base, 0) AS DOUBLE) / date_diff('day', (SELECT base_start FROM p), (SELECT start FROM p)) AS baseline_daily
  FROM (SELECT DISTINCT household_id FROM fact) h LEFT JOIN a USING (household_id)
)
SELECT *, daily_burn * day(last_day(as_of)) AS projected_month_spend,
       CASE WHEN daily_burn > 1.25 * baseline_daily THEN 'critical' WHEN daily_burn > 1.10 * baseline_daily THEN 'warning'
            ELSE 'ok' END AS status
FROM j
