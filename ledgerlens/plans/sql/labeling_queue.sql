WITH {{FACT}},
{{CTE:memo_ctes}},
g AS (
  SELECT household_id, normalized, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum(abs(transaction_amount)) AS DECIMAL(18,2)) AS total, list_sort(list_distinct(list(account_name))) AS accounts
  FROM fn WHERE category = 'Uncategorized' GROUP BY ALL
),
r AS (
  SELECT *, rows * CAST(total AS DOUBLE) AS score,
         row_number() OVER (PARTITION BY household_id ORDER BY rows * CAST(total AS DOUBLE) DESC, normalized ASC NULLS LAST) AS rank
  FROM g
)
SELECT r.household_id, CAST(rank AS INT) AS rank, r.normalized, rows, r.total, accounts, score, r.normalized AS pattern,
       v.category AS suggested_category
FROM r LEFT JOIN votes v ON v.household_id = r.household_id AND v.normalized = r.normalized
WHERE rank <= 50
