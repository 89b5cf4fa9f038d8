WITH {{FACT}},
closed AS (
  SELECT household_id, max(month) AS closed_month FROM fact, as_of
  WHERE transaction_date < date_trunc('month', as_of.d) GROUP BY household_id
),
rows AS (
  SELECT f.*, c.closed_month FROM flows f JOIN closed c USING (household_id) WHERE outflow_v IS NOT NULL
),
cur AS (
  SELECT household_id, closed_month, category, subcategory,
         CAST(sum(outflow_v) AS DECIMAL(18,2)) AS total,
         CAST(max(outflow_v) AS DECIMAL(18,2)) AS largest_amount,
         arg_min_null(memo, (-outflow_v, primary_key)) AS largest_memo
  FROM rows WHERE month = closed_month GROUP BY ALL
),
hm AS (
  SELECT household_id, category, subcategory, month, sum(outflow_v) AS mt FROM rows
  WHERE month >= closed_month - INTERVAL 6 MONTH AND month < closed_month GROUP BY ALL
),
hist AS (
  SELECT household_id, category, subcategory,
         CASE WHEN count(*) >= 2 THEN avg(CAST(mt AS DOUBLE)) END AS hist_avg
  FROM hm GROUP BY ALL
),
j AS (
  SELECT c.*, h.hist_avg,
    CASE WHEN h.hist_avg <> 0 THEN 100.0 * (CAST(total AS DOUBLE) - h.hist_avg) / h.hist_avg END AS variance_pct
  FROM cur c LEFT JOIN hist h USING (household_id, category, subcategory)
)
SELECT household_id, closed_month AS month, category, subcategory, total, largest_amount, largest_memo,
       100.0 * CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY household_id) AS DOUBLE) AS share_pct,
       hist_avg, variance_pct, coalesce(variance_pct > 25, false) AS at_risk
FROM j
