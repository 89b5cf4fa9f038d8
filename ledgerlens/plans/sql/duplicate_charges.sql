WITH {{FACT}},
r AS (
  SELECT *, coalesce(upper(nullif(trim(transaction_description), '')), upper(nullif(trim(memo), ''))) AS merchant
  FROM fact
  WHERE transaction_date > (SELECT d FROM as_of) - INTERVAL 12 MONTH AND transaction_date <= (SELECT d FROM as_of)
    AND NOT coalesce(is_internal_transfer, false) AND NOT coalesce(is_property_transaction, false)
)
SELECT household_id, primary_key, account_name, merchant, transaction_date, transaction_amount AS amount,
       CAST(CASE WHEN merchant IS NULL THEN 0 ELSE count(*) OVER (
              PARTITION BY household_id, bank_name, account_name, merchant, abs(transaction_amount) ORDER BY transaction_date
              RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) - 1 END AS BIGINT) AS duplicate_count,
       CASE WHEN merchant IS NULL THEN 0 ELSE count(*) OVER (
              PARTITION BY household_id, bank_name, account_name, merchant, abs(transaction_amount) ORDER BY transaction_date
              RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) - 1 END > 0 AS is_duplicate
FROM r
