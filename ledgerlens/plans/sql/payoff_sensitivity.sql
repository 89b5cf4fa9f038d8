WITH {{FACT}},
{{CTE:mortgage_ctes}},
e AS (SELECT mpay.*, unnest([0, 100, 250, 500, 1000]) AS extra_per_month FROM mpay)
SELECT household_id, CAST(extra_per_month AS INTEGER) AS extra_per_month,
       CAST(ceil(CAST(current_balance AS DOUBLE) / (avg_reduction + extra_per_month)) AS BIGINT) AS months_to_payoff,
       CAST(ceil(CAST(current_balance AS DOUBLE) / (avg_reduction + extra_per_month)) AS BIGINT) / 12.0 AS years_to_payoff,
       (CAST(ceil(CAST(current_balance AS DOUBLE) / avg_reduction) AS BIGINT)
        - CAST(ceil(CAST(current_balance AS DOUBLE) / (avg_reduction + extra_per_month)) AS BIGINT)) / 12.0 AS years_saved
FROM e
