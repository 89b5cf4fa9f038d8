-- Closing balance of each account's last available day per month.
month_end AS (
  SELECT household_id, bank_name, account_name, CAST(date_trunc('month', balance_date) AS DATE) AS month,
         arg_max(closing_balance, balance_date) AS balance
  FROM daily GROUP BY ALL
)
