WITH {{FACT}},
{{CTE:projection_ctes}}
SELECT p.household_id, p.scenario, p.month_index, 1.1 * income - 0.9 * expenses AS best_case,
       0.9 * income - 1.1 * expenses AS worst_case, s.net_cash_flow AS last_year_net,
       net - CAST(s.net_cash_flow AS DOUBLE) AS gap_to_last_year
FROM projections p LEFT JOIN mbs s ON s.household_id = p.household_id AND s.budget_month + INTERVAL 12 MONTH = p.month
