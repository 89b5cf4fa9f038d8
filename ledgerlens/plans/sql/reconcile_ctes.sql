-- Outflow reconciliation checks per household month.
rep AS (SELECT household_id, budget_month AS month, total_expenses, expense_count FROM mbs),
brk AS (
  SELECT household_id, month, sum(amount) AS b_total,
         coalesce(sum(amount) FILTER (WHERE category = 'Uncategorized'), 0) AS b_uncat
  FROM (SELECT household_id, month, category, sum(outflow_v) AS amount FROM flows WHERE outflow_v IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
fm AS (
  SELECT household_id, month, sum(outflow_v) AS f_outflow, count(outflow_v) AS f_rows,
         sum(outflow_v) FILTER (WHERE category = 'Uncategorized') AS f_uncat
  FROM flows GROUP BY ALL
),
wide AS (
  SELECT coalesce(rep.household_id, brk.household_id, fm.household_id) AS household_id,
         coalesce(rep.month, brk.month, fm.month) AS month, rep.total_expenses, rep.expense_count, brk.b_total,
         brk.b_uncat, fm.f_outflow, fm.f_rows, fm.f_uncat
  FROM rep FULL JOIN brk ON rep.household_id = brk.household_id AND rep.month = brk.month
  FULL JOIN fm ON coalesce(rep.household_id, brk.household_id) = fm.household_id AND coalesce(rep.month, brk.month) = fm.month
),
pairs AS (
  SELECT household_id, month, 'total' AS check_name, CAST(total_expenses AS DOUBLE) AS l,
         CASE WHEN f_rows IS NOT NULL THEN coalesce(CAST(f_outflow AS DOUBLE), 0.0) END AS r, 1 AS o FROM wide
  UNION ALL SELECT household_id, month, 'category_coverage', CAST(b_total AS DOUBLE),
         CASE WHEN f_rows IS NOT NULL THEN coalesce(CAST(f_outflow AS DOUBLE), 0.0) END, 2 FROM wide
  UNION ALL SELECT household_id, month, 'uncategorised', CAST(b_uncat AS DOUBLE),
         CASE WHEN f_rows IS NOT NULL THEN coalesce(CAST(f_uncat AS DOUBLE), 0.0) END, 3 FROM wide
  UNION ALL SELECT household_id, month, 'row_count', CAST(expense_count AS DOUBLE), CAST(f_rows AS DOUBLE), 4 FROM wide
),
checks AS (
  SELECT household_id, month, check_name, l AS left_value, r AS right_value, l - r AS delta,
         CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN abs(l - r) <= greatest(0.01, 0.02 * abs(r)) END AS pass
  FROM pairs
)
