WITH {{FACT}}
SELECT household_id, bank_name, account_name, primary_key, transaction_date, transaction_amount AS amount, memo,
       CASE WHEN abs(transaction_amount) >= 1000 THEN 'urgent' WHEN abs(transaction_amount) >= 500 THEN 'high'
            WHEN abs(transaction_amount) >= 200 THEN 'medium' WHEN abs(transaction_amount) >= 100 THEN 'low'
            ELSE 'minimal' END AS priority
FROM fact
WHERE category = 'Uncategorized' AND transaction_amount < 0
  AND transaction_date > (SELECT d FROM as_of) - INTERVAL 3 MONTH AND transaction_date <= (SELECT d FROM as_of)
