-- Twelve-month projections per household and scenario.
sc AS (SELECT DISTINCT * FROM budget_scenarios),
inc AS (
  SELECT sc.*, CAST(unnest(generate_series(1, 12)) AS INTEGER) AS month_index FROM sc
),
inc2 AS (
  SELECT *, CAST(date_trunc('month', (SELECT d FROM as_of)) + to_months(month_index) AS DATE) AS month,
         (primary_base * work_factor + 0.3 * secondary_base + other_base) * pow(1.0 + income_growth_rate / 12.0, month_index)
           + (annual_bonus + annual_tax_refund) / 12.0 AS income
  FROM inc
),
base AS (
  SELECT household_id, avg(CAST(total_expenses AS DOUBLE)) AS base_expense, stddev_samp(CAST(total_expenses AS DOUBLE)) AS sd
  FROM (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY budget_month DESC) AS back
        FROM mbs WHERE budget_month < date_trunc('month', (SELECT d FROM as_of))) WHERE back <= 12
  GROUP BY household_id
),
proj AS (
  SELECT i.household_id, i.scenario, i.month_index, i.month, i.income,
         b.base_expense * pow(1.0 + i.expense_growth_rate / 12.0, i.month_index) AS expenses, coalesce(b.sd, 0.0) AS sd
  FROM inc2 i JOIN base b USING (household_id)
),
projections AS (
  SELECT household_id, scenario, month_index, month, income, expenses, expenses * 0.9 AS expenses_low,
         expenses * 1.1 AS expenses_high, expenses - sd AS expenses_sd_low, expenses + sd AS expenses_sd_high,
         income - expenses AS net,
         sum(income - expenses) OVER (PARTITION BY household_id, scenario ORDER BY month_index
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_net,
         CASE WHEN income <> 0 THEN 100.0 * (income - expenses) / income ELSE 0.0 END AS savings_rate_pct
  FROM proj
)
