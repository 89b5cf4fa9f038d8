WITH acc AS (
  SELECT *, upper(trim(pattern)) AS p FROM rule_proposals WHERE lower(trim(decision)) = 'accepted'
),
g AS (
  SELECT household_id, p, account_name, arg_min_null(category, proposal_id) AS category,
         arg_min_null(subcategory, proposal_id) AS subcategory, arg_min_null(store, proposal_id) AS store, min(proposal_id) AS pid
  FROM acc GROUP BY household_id, p, account_name
),
have AS (
  SELECT DISTINCT household_id, coalesce(lower(trim(transaction_description)), '') AS d,
         coalesce(lower(trim(account_name)), '') AS a
  FROM category_rules WHERE household_id IS NOT NULL
),
new AS (
  SELECT g.* FROM g WHERE NOT EXISTS (
    SELECT 1 FROM have h WHERE h.household_id = g.household_id AND h.d = coalesce(lower(trim(g.p)), '')
      AND h.a = coalesce(lower(trim(g.account_name)), ''))
)
SELECT rule_id, household_id, transaction_description, account_name, category, subcategory, store, false AS is_new
FROM category_rules
UNION ALL
SELECT (SELECT coalesce(max(rule_id), 0) FROM category_rules) + pid, household_id, p, account_name, category, subcategory,
       store, true
FROM new
