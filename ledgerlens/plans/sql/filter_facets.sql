WITH {{FACT}},
r AS (
  SELECT household_id, abs(transaction_amount) AS a, account_name,
         coalesce(nullif(trim(transaction_description), ''), nullif(trim(memo), '')) AS merchant, category
  FROM fact WHERE transaction_amount < 0 AND NOT coalesce(is_internal_transfer, false)
),
l AS (
  SELECT household_id, 'account' AS facet, account_name AS value, a FROM r
  UNION ALL SELECT household_id, 'merchant', merchant, a FROM r
  UNION ALL SELECT household_id, 'category', category, a FROM r
),
g AS (
  SELECT household_id, facet, value, CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(sum(a) AS DECIMAL(18,2)) AS total
  FROM l GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY household_id, facet ORDER BY transaction_count DESC,
                                                                       value ASC NULLS LAST) AS INT) AS rank
FROM g
