WITH {{FACT}},
a AS (
  SELECT household_id, category, subcategory, CAST(sum(spend_v) AS DECIMAL(18,2)) AS total,
         CAST(count(*) AS BIGINT) AS transaction_count
  FROM flows f, as_of
  WHERE spend_v IS NOT NULL AND transaction_date > as_of.d - INTERVAL 12 MONTH AND transaction_date <= as_of.d
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY household_id ORDER BY total DESC, subcategory, category) AS INT) AS rank
FROM a
