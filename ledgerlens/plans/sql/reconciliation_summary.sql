WITH {{FACT}},
{{CTE:reconcile_ctes}},
s AS (
  SELECT household_id, month, CAST(count(*) FILTER (WHERE pass) AS BIGINT) AS passed,
         CAST(count(*) FILTER (WHERE NOT pass) AS BIGINT) AS failed, CAST(count(*) AS BIGINT) AS total
  FROM checks GROUP BY ALL
)
SELECT *, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       month = max(month) OVER (PARTITION BY household_id) AS is_latest
FROM s
