WITH {{FACT}},
{{CTE:memo_ctes}}
SELECT household_id, memo, normalized FROM norm
