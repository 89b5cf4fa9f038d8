WITH as_of AS (SELECT max(transaction_date) AS d FROM ledger_rows),
s AS (SELECT DISTINCT * FROM budget_scenarios),
m AS (SELECT s.*, CAST(unnest(generate_series(1, 12)) AS INTEGER) AS month_index FROM s)
SELECT household_id, scenario, month_index,
       CAST(date_trunc('month', (SELECT d FROM as_of)) + to_months(month_index) AS DATE) AS month,
       primary_base * work_factor + 0.3 * secondary_base + other_base AS base_income,
       (primary_base * work_factor + 0.3 * secondary_base + other_base) * pow(1.0 + income_growth_rate / 12.0, month_index)
         + (annual_bonus + annual_tax_refund) / 12.0 AS income
FROM m
