WITH {{FACT}}
SELECT household_id, month,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Salary'), 0) AS DECIMAL(18,2)) AS salary,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Food & Drink'), 0) AS DECIMAL(18,2)) AS food_drink,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Household & Services'), 0) AS DECIMAL(18,2)) AS household_services,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Family & Kids'), 0) AS DECIMAL(18,2)) AS family_kids,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Health & Beauty'), 0) AS DECIMAL(18,2)) AS health_beauty,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Leisure'), 0) AS DECIMAL(18,2)) AS leisure,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Shopping'), 0) AS DECIMAL(18,2)) AS shopping,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Transport'), 0) AS DECIMAL(18,2)) AS transport,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Mortgage'), 0) AS DECIMAL(18,2)) AS mortgage,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Bank Transaction'), 0) AS DECIMAL(18,2)) AS bank_transaction,
  CAST(coalesce(sum(spend_v) FILTER (WHERE category = 'Uncategorized'), 0) AS DECIMAL(18,2)) AS uncategorized,
  CAST(coalesce(sum(spend_v), 0) AS DECIMAL(18,2)) AS total
FROM flows, as_of
WHERE month > date_trunc('month', as_of.d) - INTERVAL 24 MONTH AND month <= date_trunc('month', as_of.d)
GROUP BY household_id, month
