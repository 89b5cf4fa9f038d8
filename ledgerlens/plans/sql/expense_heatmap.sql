WITH {{FACT}}
SELECT household_id, CAST(year(transaction_date) AS INT) AS year,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 1) AS DECIMAL(18,2)) AS m01,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 2) AS DECIMAL(18,2)) AS m02,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 3) AS DECIMAL(18,2)) AS m03,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 4) AS DECIMAL(18,2)) AS m04,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 5) AS DECIMAL(18,2)) AS m05,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 6) AS DECIMAL(18,2)) AS m06,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 7) AS DECIMAL(18,2)) AS m07,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 8) AS DECIMAL(18,2)) AS m08,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 9) AS DECIMAL(18,2)) AS m09,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 10) AS DECIMAL(18,2)) AS m10,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 11) AS DECIMAL(18,2)) AS m11,
  CAST(sum(spend_v) FILTER (WHERE month(transaction_date) = 12) AS DECIMAL(18,2)) AS m12,
  CAST(sum(spend_v) AS DECIMAL(18,2)) AS year_total
FROM flows WHERE spend_v IS NOT NULL GROUP BY 1, 2
