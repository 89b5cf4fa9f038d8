WITH {{FACT}},
{{CTE:memo_ctes}}
SELECT household_id, unknown, known, overlap, jaccard, category, subcategory FROM fuzzy
