-- Unanchored month-end home-loan and offset balances per household.
mrows AS (
  SELECT household_id, bank_name, account_name, transaction_date, extract_date, line_number, primary_key,
         running_balance, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CASE WHEN lower(account_name) LIKE '%homeloan%' OR lower(account_name) LIKE '%home\_loan%' ESCAPE '\'
                   OR lower(account_name) LIKE '%mortgage%' THEN 'Mortgage'
              WHEN lower(account_name) LIKE '%offset%' THEN 'Offset' END AS account_type
  FROM fact
),
mr AS (SELECT * FROM mrows WHERE account_type IS NOT NULL),
mclose AS (
  SELECT household_id, bank_name, account_name, account_type, month,
         arg_max(running_balance, (transaction_date, extract_date IS NOT NULL, extract_date, line_number, primary_key)) AS closing
  FROM mr GROUP BY ALL
),
mspan AS (SELECT household_id, max(month) AS last_m, max(transaction_date) AS last_row FROM mr GROUP BY household_id),
mgrid AS (
  SELECT a.household_id, a.bank_name, a.account_name, a.account_type,
         CAST(unnest(generate_series(a.first_m, s.last_m, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT household_id, bank_name, account_name, account_type, min(month) AS first_m FROM mclose GROUP BY ALL) a
  JOIN mspan s USING (household_id)
),
mcarry AS (
  SELECT g.*, last_value(c.closing IGNORE NULLS) OVER (
           PARTITION BY g.household_id, g.bank_name, g.account_name ORDER BY g.month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
  FROM mgrid g LEFT JOIN mclose c
    ON c.household_id = g.household_id AND c.bank_name = g.bank_name AND c.account_name = g.account_name
   AND c.month = g.month
),
mortgage_monthly AS (
  SELECT m.household_id, m.month,
         CAST(abs(coalesce(sum(closing) FILTER (WHERE account_type = 'Mortgage'), 0)) AS DECIMAL(18,2)) AS loan_balance,
         CAST(coalesce(sum(closing) FILTER (WHERE account_type = 'Offset'), 0) AS DECIMAL(18,2)) AS offset_balance,
         any_value(s.last_row) AS last_row
  FROM mcarry m JOIN mspan s USING (household_id) GROUP BY m.household_id, m.month
),
mpay AS (
  SELECT household_id,
         coalesce(avg(CAST(reduction AS DOUBLE)) FILTER (WHERE back <= 12 AND reduction > 0), 1.0) AS avg_reduction,
         arg_max(loan_balance, month) AS current_balance
  FROM (SELECT *, lag(loan_balance) OVER (PARTITION BY household_id ORDER BY month) - loan_balance AS reduction,
               row_number() OVER (PARTITION BY household_id ORDER BY month DESC) AS back
        FROM mortgage_monthly) GROUP BY household_id
)
