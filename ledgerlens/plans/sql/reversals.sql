WITH {{FACT}},
r AS (
  SELECT *, coalesce(upper(nullif(trim(transaction_description), '')), upper(nullif(trim(memo), ''))) AS merchant
  FROM fact
  WHERE transaction_date > (SELECT d FROM as_of) - INTERVAL 12 MONTH AND transaction_date <= (SELECT d FROM as_of)
),
w AS (
  SELECT *,
    count(*) FILTER (WHERE transaction_amount > 0) OVER g AS pos,
    count(*) FILTER (WHERE transaction_amount < 0) OVER g AS neg
  FROM r WINDOW g AS (PARTITION BY household_id, bank_name, account_name, merchant, abs(transaction_amount)
                      ORDER BY transaction_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY FOLLOWING)
)
SELECT household_id, primary_key, account_name, merchant, transaction_date, transaction_amount AS amount,
       CASE WHEN transaction_amount < 0 THEN 'REVERSAL' ELSE 'CHARGEBACK' END AS kind
FROM w
WHERE merchant IS NOT NULL AND ((transaction_amount < 0 AND pos > 0) OR (transaction_amount > 0 AND neg > 0))
