WITH {{FACT}},
{{CTE:reconcile_ctes}}
SELECT * FROM checks
