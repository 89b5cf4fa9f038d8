SELECT outcome_id, household_id, lower(trim(status)) AS status_clean, lower(trim(status)) = 'achieved' AS achieved,
       CAST(actual_value - target_value AS DECIMAL(18,2)) AS gap,
       CAST(date_diff('day', recommendation_date, outcome_date) AS INTEGER) AS days_to_outcome
FROM advice_outcomes
