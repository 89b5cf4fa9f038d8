-- Recurring charge groups shared by the recurring and upcoming-bill statements.
rec_rows AS (
  SELECT household_id, category, subcategory, account_name, transaction_date, month, outflow_v AS v,
         regexp_replace(upper(CASE WHEN trim(transaction_description) <> '' THEN transaction_description ELSE memo END),
                        '[^A-Z ]', '', 'g') AS merchant_key
  FROM flows WHERE outflow_v IS NOT NULL AND transaction_date <= (SELECT d FROM as_of)
),
rec_g AS (
  SELECT household_id, merchant_key, category, subcategory, account_name, CAST(count(*) AS BIGINT) AS charge_count,
         CAST(count(DISTINCT month) AS BIGINT) AS months_appeared, sum(v) AS total,
         stddev_samp(CAST(v AS DOUBLE)) AS sd, avg(CAST(v AS DOUBLE)) AS mean, max(transaction_date) AS last_date
  FROM rec_rows WHERE length(merchant_key) > 3 GROUP BY ALL HAVING count(*) >= 3
),
rec_days AS (
  SELECT DISTINCT r.household_id, r.merchant_key, r.category, r.subcategory, r.account_name, r.transaction_date
  FROM rec_rows r SEMI JOIN rec_g g
    ON r.household_id = g.household_id AND r.merchant_key = g.merchant_key AND r.category = g.category
   AND r.subcategory = g.subcategory AND r.account_name = g.account_name
),
rec_gap AS (
  SELECT household_id, merchant_key, category, subcategory, account_name, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap
  FROM (SELECT *, transaction_date - lag(transaction_date) OVER (
          PARTITION BY household_id, merchant_key, category, subcategory, account_name ORDER BY transaction_date) AS gap
        FROM rec_days) GROUP BY ALL
),
recurring AS (
  SELECT g.household_id, g.merchant_key, g.category, g.subcategory, g.account_name, charge_count, months_appeared,
         CASE WHEN charge_count * 10 >= months_appeared * 9 AND months_appeared >= 3 THEN 'Monthly'
              WHEN charge_count * 30 >= months_appeared * 8 AND months_appeared >= 6 THEN 'Quarterly'
              WHEN charge_count * 60 >= months_appeared * 8 AND months_appeared >= 12 THEN 'Semi-Annual'
              WHEN charge_count * 120 >= months_appeared * 8 AND months_appeared >= 24 THEN 'Annual'
              WHEN months_appeared >= 6 THEN 'Irregular Recurring'
              ELSE 'One-time/Rare' END AS recurrence_type,
         greatest(0.0, least(100.0, 100.0 - 100.0 * coalesce(sd / nullif(mean, 0), 0.0))) AS consistency,
         CAST(total AS DOUBLE) / months_appeared AS monthly_cost,
         12.0 * CAST(total AS DOUBLE) / months_appeared AS annual_cost, last_date,
         last_date >= (SELECT d FROM as_of) - INTERVAL 60 DAY AS is_active,
         date_diff('day', last_date, (SELECT d FROM as_of)) AS since,
         CASE WHEN median_gap IS NULL THEN NULL WHEN median_gap <= 10 THEN 'weekly'
              WHEN median_gap <= 20 THEN 'fortnightly' WHEN median_gap <= 45 THEN 'monthly'
              WHEN median_gap <= 120 THEN 'quarterly' WHEN median_gap <= 240 THEN 'semi-annual'
              ELSE 'annual' END AS cadence
  FROM rec_g g LEFT JOIN rec_gap p
    ON g.household_id = p.household_id AND g.merchant_key = p.merchant_key AND g.category = p.category
   AND g.subcategory = p.subcategory AND g.account_name = p.account_name
)
