WITH {{FACT}},
r AS (
  SELECT household_id, month, upper(trim(memo)) AS memo_key, abs(transaction_amount) AS value
  FROM flows
  WHERE transaction_amount < 0
    AND (coalesce(upper(memo) LIKE '%INTEREST%', false) OR coalesce(subcategory = 'Interest', false))
    AND transaction_date >= make_date(year((SELECT d FROM as_of)) - 1, 1, 1) AND transaction_date <= (SELECT d FROM as_of)
),
keep AS (
  SELECT household_id, memo_key FROM (
    SELECT household_id, memo_key, row_number() OVER (PARTITION BY household_id ORDER BY n DESC, memo_key ASC NULLS LAST) AS rk
    FROM (SELECT household_id, memo_key, count(*) AS n FROM r GROUP BY household_id, memo_key)) WHERE rk <= 50
)
SELECT r.household_id, r.month, CASE WHEN k.household_id IS NOT NULL THEN r.memo_key ELSE 'OTHER' END AS memo_key,
       CAST(sum(r.value) AS DECIMAL(18,2)) AS interest, CAST(count(*) AS BIGINT) AS rows
FROM r LEFT JOIN keep k ON k.household_id = r.household_id AND k.memo_key IS NOT DISTINCT FROM r.memo_key
GROUP BY ALL
