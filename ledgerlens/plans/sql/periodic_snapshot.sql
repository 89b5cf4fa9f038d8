WITH {{FACT}},
bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM ledger_rows),
active AS (
  SELECT household_id, bank_name, account_name, transaction_date AS snapshot_date, category,
         CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS amount_sum,
         CAST(CAST(sign(sum(transaction_amount)) * ((CAST(abs(sum(transaction_amount)) * 100 AS BIGINT) * 2 + count(*))
              // (2 * count(*))) AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS amount_mean,
         CAST(max(account_balance) AS DECIMAL(18,2)) AS max_balance,
         CAST(count(*) FILTER (WHERE transaction_amount < 0) AS BIGINT) AS debit_count,
         CAST(count(*) FILTER (WHERE transaction_amount > 0) AS BIGINT) AS credit_count
  FROM fact, bounds WHERE transaction_date BETWEEN lo AND hi GROUP BY ALL
),
span AS (
  SELECT household_id, bank_name, account_name,
         CAST(unnest(generate_series(greatest(min(transaction_date), (SELECT lo FROM bounds)), (SELECT hi FROM bounds),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM fact WHERE transaction_date <= (SELECT hi FROM bounds) GROUP BY household_id, bank_name, account_name
)
SELECT * FROM active
UNION ALL
SELECT s.household_id, s.bank_name, s.account_name, s.d, NULL, 0, 0, NULL, NULL, 0, 0
FROM span s WHERE NOT EXISTS (
  SELECT 1 FROM fact f WHERE f.household_id = s.household_id AND f.bank_name = s.bank_name
   AND f.account_name = s.account_name AND f.transaction_date = s.d)
