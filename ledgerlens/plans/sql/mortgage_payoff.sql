WITH {{FACT}},
{{CTE:mortgage_ctes}}
SELECT household_id, current_balance, avg_reduction,
       CAST(ceil(CAST(current_balance AS DOUBLE) / avg_reduction) AS BIGINT) AS months_to_payoff,
       CAST(ceil(CAST(current_balance AS DOUBLE) / avg_reduction) AS BIGINT) / 12.0 AS years_to_payoff,
       CAST(year((SELECT d FROM as_of)) + ceil(CAST(ceil(CAST(current_balance AS DOUBLE) / avg_reduction) AS BIGINT) / 12.0) AS INTEGER) AS payoff_year
FROM mpay
