WITH {{FACT}},
closed AS (
  SELECT household_id, max(month) AS closed_month FROM fact
  WHERE transaction_date < date_trunc('month', (SELECT d FROM as_of)) GROUP BY household_id
),
r AS (
  SELECT f.household_id, f.category, abs(f.transaction_amount) AS v,
         12 * (year(c.closed_month) - year(f.transaction_date)) + month(c.closed_month) - month(f.transaction_date) AS lag
  FROM fact f JOIN closed c USING (household_id)
  WHERE f.transaction_amount < 0 AND NOT coalesce(f.is_internal_transfer, false)
    AND f.category IN ('Food & Drink', 'Family & Kids', 'Health & Beauty', 'Household & Services')
),
a AS (
  SELECT household_id, category, sum(v) FILTER (WHERE lag = 0) AS m0, sum(v) FILTER (WHERE lag = 1) AS m1,
         sum(v) FILTER (WHERE lag = 2) AS m2
  FROM r WHERE lag BETWEEN 0 AND 2 GROUP BY ALL
),
g AS (
  SELECT household_id, closed_month, unnest(['Food & Drink', 'Family & Kids', 'Health & Beauty', 'Household & Services']) AS category
  FROM closed
),
j AS (
  SELECT g.household_id, g.closed_month AS month, g.category, coalesce(a.m0, 0) AS m0, coalesce(a.m1, 0) AS m1,
         coalesce(a.m2, 0) AS m2, s.children
  FROM g LEFT JOIN a USING (household_id, category) LEFT JOIN household_settings s USING (household_id)
)
SELECT household_id, month, category, CAST(m0 AS DECIMAL(18,2)) AS amount, CAST(m1 AS DECIMAL(18,2)) AS prev_amount,
       CAST(m0 + m1 + m2 AS DOUBLE) / 3.0 AS avg3,
       CASE WHEN CAST(m0 + m1 + m2 AS DOUBLE) / 3.0 <> 0
            THEN 100.0 * (CAST(m0 AS DOUBLE) - CAST(m0 + m1 + m2 AS DOUBLE) / 3.0) / (CAST(m0 + m1 + m2 AS DOUBLE) / 3.0) END AS variance_pct,
       CASE WHEN children > 0 THEN CAST(m0 AS DOUBLE) / children END AS per_child
FROM j
