WITH {{FACT}},
{{CTE:month_end_ctes}},
j AS (
  SELECT m.*, a.account_type FROM month_end m JOIN accdim a
    ON a.household_id = m.household_id AND a.bank_name = m.bank_name AND a.account_name = m.account_name
  WHERE a.account_type IN ('Mortgage', 'Offset')
)
SELECT household_id, month,
       CAST(coalesce(sum(balance) FILTER (WHERE account_type = 'Mortgage'), 0) AS DECIMAL(18,2)) AS loan_balance,
       CAST(coalesce(sum(balance) FILTER (WHERE account_type = 'Offset'), 0) AS DECIMAL(18,2)) AS offset_balance,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS net_position
FROM j GROUP BY ALL
