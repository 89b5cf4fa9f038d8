WITH {{FACT}},
{{CTE:projection_ctes}}
SELECT household_id, scenario, month_index, income, expenses, expenses_low, expenses_high, expenses_sd_low,
       expenses_sd_high, net, cumulative_net, savings_rate_pct
FROM projections
