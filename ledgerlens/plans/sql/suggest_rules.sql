WITH {{FACT}},
{{CTE:memo_ctes}},
exact AS (
  SELECT u.household_id, u.normalized AS pattern, v.category, v.subcategory, v.store, 'exact' AS method, v.confidence AS score
  FROM unknown u JOIN votes v USING (household_id, normalized)
),
fz AS (
  SELECT household_id, unknown AS pattern, category, subcategory, store, 'fuzzy' AS method, jaccard AS score
  FROM fuzzy f WHERE jaccard >= 0.2
    AND NOT EXISTS (SELECT 1 FROM exact e WHERE e.household_id = f.household_id AND e.pattern = f.unknown)
),
s AS (SELECT * FROM exact UNION ALL SELECT * FROM fz)
SELECT *, '"' || replace(coalesce(pattern, ''), '"', '""') || '","' || replace(coalesce(category, ''), '"', '""') || '","'
          || replace(coalesce(subcategory, ''), '"', '""') || '","' || replace(coalesce(store, ''), '"', '""') || '"' AS csv_line
FROM s
