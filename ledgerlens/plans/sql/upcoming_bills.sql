WITH {{FACT}},
{{CTE:recurring_ctes}},
s AS (
  SELECT *, CASE recurrence_type WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Semi-Annual' THEN 6
                 WHEN 'Annual' THEN 12 END AS step,
         CAST(date_trunc('month', (SELECT d FROM as_of)) + INTERVAL 1 MONTH AS DATE) AS target
  FROM recurring WHERE is_active AND recurrence_type IN ('Monthly', 'Quarterly', 'Semi-Annual', 'Annual')
),
k AS (
  SELECT *, CASE WHEN day(last_date) > 28 THEN last_day(target)
                 ELSE make_date(year(target), month(target), day(last_date)) END AS due_date
  FROM s WHERE CAST(date_trunc('month', last_date + to_months(step)) AS DATE) = target
)
SELECT household_id, merchant_key, category, subcategory, account_name, due_date, monthly_cost * step AS expected_amount,
       CASE WHEN day(due_date) <= 7 THEN 'high' WHEN day(due_date) <= 14 THEN 'medium' ELSE 'low' END AS priority
FROM k
