WITH {{FACT}},
m AS (
  SELECT household_id, month,
         CAST(coalesce(sum(abs(transaction_amount)) FILTER (WHERE transaction_amount < 0 AND NOT coalesce(subcategory = 'Interest', false)), 0) AS DECIMAL(18,2)) AS paid,
         CAST(coalesce(sum(abs(transaction_amount)) FILTER (WHERE coalesce(subcategory = 'Interest', false)), 0) AS DECIMAL(18,2)) AS interest
  FROM flows WHERE category = 'Mortgage' GROUP BY ALL
)
SELECT household_id, month, paid, interest, CAST(paid - interest AS DECIMAL(18,2)) AS principal FROM m
