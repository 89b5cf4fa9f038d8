WITH {{FACT}},
last_end AS (
  SELECT CASE WHEN last_day(d) = d THEN d ELSE CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) END AS e FROM as_of
),
ends AS (
  SELECT last_day(CAST((SELECT e FROM last_end) - to_months(CAST(i AS INTEGER)) AS DATE)) AS month_end
  FROM range(24) t(i)
),
rows AS (
  SELECT d.household_id, d.balance_date AS month_end, d.bank_name, d.account_name, d.closing_balance AS balance,
         coalesce(a.is_liability, false) AS liab
  FROM daily d JOIN ends e ON d.balance_date = e.month_end
  LEFT JOIN accdim a ON a.household_id = d.household_id AND a.bank_name = d.bank_name AND a.account_name = d.account_name
),
tot AS (
  SELECT household_id, month_end,
         CAST(coalesce(sum(balance) FILTER (WHERE NOT liab), 0) AS DECIMAL(18,2)) AS a,
         CAST(coalesce(sum(abs(balance)) FILTER (WHERE liab), 0) AS DECIMAL(18,2)) AS l
  FROM rows GROUP BY ALL
)
SELECT household_id, month_end, bank_name, account_name, balance FROM rows
UNION ALL SELECT household_id, month_end, NULL, '__assets__', a FROM tot
UNION ALL SELECT household_id, month_end, NULL, '__liabilities__', l FROM tot
UNION ALL SELECT household_id, month_end, NULL, '__net_worth__', CAST(a - l AS DECIMAL(18,2)) FROM tot
