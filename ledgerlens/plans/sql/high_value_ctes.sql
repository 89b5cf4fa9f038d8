-- Uncategorised money out per period, account and memo, with a suggestion.
hv_rows AS (SELECT * FROM fn WHERE category = 'Uncategorized' AND transaction_amount < 0),
hv_long AS (
  SELECT household_id, account_name, normalized, abs(transaction_amount) AS v, 'month' AS period_type,
         CAST(date_trunc('month', transaction_date) AS DATE) AS period_start FROM hv_rows
  UNION ALL SELECT household_id, account_name, normalized, abs(transaction_amount), 'quarter',
         CAST(date_trunc('quarter', transaction_date) AS DATE) FROM hv_rows
  UNION ALL SELECT household_id, account_name, normalized, abs(transaction_amount), 'year',
         CAST(date_trunc('year', transaction_date) AS DATE) FROM hv_rows
),
hv AS (
  SELECT a.household_id, a.period_type, a.period_start, a.account_name, a.normalized, a.total, a.rows,
         CASE WHEN f.category IS NOT NULL THEN f.category ELSE v.category END AS suggested_category,
         CASE WHEN f.category IS NOT NULL THEN f.subcategory ELSE v.subcategory END AS suggested_subcategory
  FROM (SELECT household_id, period_type, period_start, account_name, normalized, CAST(sum(v) AS DECIMAL(18,2)) AS total,
               CAST(count(*) AS BIGINT) AS rows FROM hv_long GROUP BY ALL HAVING sum(v) > 200) a
  LEFT JOIN fuzzy f ON f.household_id = a.household_id AND f.unknown = a.normalized
  LEFT JOIN votes v ON v.household_id = a.household_id AND v.normalized = a.normalized
)
