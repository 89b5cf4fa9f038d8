WITH {{FACT}},
{{CTE:memo_ctes}},
{{CTE:high_value_ctes}}
SELECT 'suggested' AS cut, household_id, period_type, period_start, account_name, normalized, total
FROM hv WHERE suggested_category IS NOT NULL
UNION ALL
SELECT 'confident', household_id, period_type, period_start, account_name, normalized, total
FROM hv WHERE EXISTS (SELECT 1 FROM votes v WHERE v.household_id = hv.household_id AND v.normalized = hv.normalized
                       AND v.support >= 1 AND v.confidence >= 0.4)
UNION ALL
SELECT 'unsuggested', household_id, period_type, period_start, account_name, normalized, total
FROM hv WHERE suggested_category IS NULL
