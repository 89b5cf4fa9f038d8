WITH {{FACT}},
m AS (
  SELECT household_id, month, CAST(coalesce(sum(income_v), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(outflow_v), 0) AS DECIMAL(18,2)) AS expenses,
         CAST(coalesce(sum(abs(transaction_amount)) FILTER (WHERE coalesce(is_internal_transfer, false)), 0) AS DECIMAL(18,2)) AS transfers
  FROM flows WHERE month < date_trunc('month', (SELECT d FROM as_of)) GROUP BY ALL
),
d AS (
  SELECT household_id, month,
         CAST(income - coalesce(lag(income) OVER g, 0) AS DECIMAL(18,2)) AS d_income,
         CAST(-(expenses - coalesce(lag(expenses) OVER g, 0)) AS DECIMAL(18,2)) AS d_expenses,
         CAST(transfers - coalesce(lag(transfers) OVER g, 0) AS DECIMAL(18,2)) AS d_transfers,
         CAST((income - expenses) - coalesce(lag(income - expenses) OVER g, 0) AS DECIMAL(18,2)) AS d_net
  FROM m WINDOW g AS (PARTITION BY household_id ORDER BY month)
)
SELECT household_id, month, 'income' AS step, 1 AS step_order, d_income AS amount FROM d
UNION ALL SELECT household_id, month, 'expenses', 2, d_expenses FROM d
UNION ALL SELECT household_id, month, 'transfers', 3, d_transfers FROM d
UNION ALL SELECT household_id, month, 'net', 4, d_net FROM d
