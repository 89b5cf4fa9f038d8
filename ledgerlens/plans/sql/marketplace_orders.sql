WITH {{FACT}},
pat AS (
  SELECT household_id, '(?i)' || marketplace_pattern AS p FROM household_settings
  WHERE marketplace_pattern IS NOT NULL AND trim(marketplace_pattern) <> ''
),
r AS (
  SELECT f.household_id, f.month, f.transaction_date, abs(f.transaction_amount) AS value,
         coalesce(regexp_matches(f.memo, '(?i)(prime|subscription|membership)'), false) AS sub
  FROM flows f JOIN pat ON f.household_id = pat.household_id
  WHERE f.transaction_amount < 0
    AND (coalesce(regexp_matches(f.store, pat.p), false) OR coalesce(regexp_matches(f.transaction_description, pat.p), false)
         OR coalesce(regexp_matches(f.memo, pat.p), false))
),
m AS (
  SELECT household_id, month, CAST(count(DISTINCT CAST(transaction_date AS VARCHAR) || '|' || CAST(sub AS VARCHAR)) AS BIGINT) AS orders,
         CAST(coalesce(sum(value) FILTER (WHERE sub), 0) AS DECIMAL(18,2)) AS subscription_value,
         CAST(coalesce(sum(value) FILTER (WHERE NOT sub), 0) AS DECIMAL(18,2)) AS oneoff_value,
         CAST(sum(value) AS DECIMAL(18,2)) AS total
  FROM r GROUP BY ALL
)
SELECT m.*, CASE WHEN p.total <> 0 THEN 100.0 * (CAST(m.total AS DOUBLE) - CAST(p.total AS DOUBLE)) / CAST(p.total AS DOUBLE) END AS mom_pct
FROM m LEFT JOIN m p ON p.household_id = m.household_id AND p.month + INTERVAL 1 MONTH = m.month
