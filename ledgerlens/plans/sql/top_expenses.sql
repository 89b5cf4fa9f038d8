WITH {{FACT}},
r AS (
  SELECT f.*, row_number() OVER (PARTITION BY household_id ORDER BY spend_v DESC, transaction_date DESC,
                                                            primary_key) AS rn
  FROM flows f, as_of
  WHERE spend_v IS NOT NULL AND transaction_date > as_of.d - INTERVAL 12 MONTH AND transaction_date <= as_of.d
)
SELECT household_id, CAST(rn AS INT) AS rank, primary_key, transaction_date, CAST(spend_v AS DECIMAL(18,2)) AS amount,
       memo, category, subcategory, account_name
FROM r WHERE rn <= 20
