WITH {{FACT}},
{{CTE:month_end_ctes}}
SELECT household_id, bank_name, account_name, month, CAST(balance AS DECIMAL(18,2)) AS balance,
       CAST(coalesce(balance - lag(balance) OVER (PARTITION BY household_id, bank_name, account_name ORDER BY month), 0)
            AS DECIMAL(18,2)) AS diff
FROM month_end
