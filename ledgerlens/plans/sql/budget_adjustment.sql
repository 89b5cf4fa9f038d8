WITH {{FACT}},
long AS (
  SELECT household_id, budget_month, total_expenses, net_cash_flow, savings_rate_pct,
         avg(CAST(total_expenses AS DOUBLE)) OVER (PARTITION BY household_id ORDER BY budget_month
                                                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS target_expenses
  FROM mbs
),
closed AS (
  SELECT * FROM long WHERE budget_month < CAST(date_trunc('month', (SELECT d FROM as_of)) AS DATE)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY budget_month DESC) AS rn FROM closed)
  WHERE rn = 1
)
SELECT household_id, budget_month, total_expenses, target_expenses, net_cash_flow, savings_rate_pct,
       CASE WHEN net_cash_flow < 0 THEN 'Critical' WHEN savings_rate_pct < 5 THEN 'High' ELSE 'Medium' END AS priority,
       CASE WHEN target_expenses IS NULL THEN 0.0
            WHEN CAST(total_expenses AS DOUBLE) > 1.10 * target_expenses THEN 0.5 * (CAST(total_expenses AS DOUBLE) - target_expenses)
            WHEN CAST(total_expenses AS DOUBLE) > 1.05 * target_expenses THEN 0.75 * (CAST(total_expenses AS DOUBLE) - target_expenses)
            ELSE 0.0 END AS potential_saving
FROM latest
