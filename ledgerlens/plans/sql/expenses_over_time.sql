WITH {{FACT}},
m AS (
  SELECT household_id, bank_name, account_name, category, month, CAST(sum(spend_v) AS DECIMAL(18,2)) AS amount
  FROM flows WHERE spend_v IS NOT NULL GROUP BY ALL
),
y AS (
  SELECT m.*, CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS last_year_amount
  FROM m LEFT JOIN m p ON p.household_id = m.household_id AND p.bank_name = m.bank_name
   AND p.account_name = m.account_name AND p.category = m.category AND p.month + INTERVAL 12 MONTH = m.month
)
SELECT household_id, bank_name, account_name, category, month, amount, last_year_amount,
       CAST(sum(amount) OVER g AS DECIMAL(18,2)) AS rolling_12,
       CAST(sum(last_year_amount) OVER g AS DECIMAL(18,2)) AS rolling_12_last_year
FROM y
WINDOW g AS (PARTITION BY household_id, bank_name, account_name, category ORDER BY month
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
