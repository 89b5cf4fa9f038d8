WITH {{FACT}},
m AS (
  SELECT household_id, category, month, CAST(sum(spend_v) AS DECIMAL(18,2)) AS amount
  FROM flows WHERE spend_v IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT *, avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY household_id, category ORDER BY month
                                              ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
  FROM m
),
v AS (
  SELECT *, CASE WHEN baseline <> 0 THEN 100.0 * (CAST(amount AS DOUBLE) - baseline) / baseline END AS variance_pct
  FROM b WHERE month < date_trunc('month', (SELECT d FROM as_of))
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY household_id, month ORDER BY amount DESC, category ASC NULLS LAST) AS INT) AS rank
  FROM v
)
SELECT household_id, month, category, amount, baseline, variance_pct,
       CASE WHEN variance_pct > 10 THEN 'over' WHEN variance_pct < -10 THEN 'under' ELSE 'on_track' END AS status,
       CAST(CASE WHEN variance_pct >= 20 THEN 3 WHEN variance_pct >= 10 THEN 2 WHEN variance_pct <= -20 THEN -2
                 WHEN variance_pct <= -10 THEN -1 ELSE 0 END AS INT) AS intensity, rank
FROM r WHERE rank <= 10
