WITH {{FACT}},
v AS (
  SELECT household_id, category, transaction_date, month, vendor_v AS v,
         coalesce(upper(nullif(trim(transaction_description), '')), upper(nullif(trim(memo), ''))) AS merchant
  FROM flows WHERE vendor_v IS NOT NULL AND transaction_date <= (SELECT d FROM as_of)
),
a AS (
  SELECT household_id, merchant, category,
         CAST(sum(v) AS DECIMAL(18,2)) AS lifetime,
         CAST(coalesce(sum(v) FILTER (WHERE transaction_date >= (SELECT d FROM as_of) - INTERVAL 90 DAY), 0) AS DECIMAL(18,2)) AS spend_90d,
         CAST(coalesce(sum(v) FILTER (WHERE transaction_date >= (SELECT d FROM as_of) - INTERVAL 365 DAY), 0) AS DECIMAL(18,2)) AS spend_365d,
         CAST(count(*) AS BIGINT) AS txn_count,
         quantile_cont(CAST(v AS DOUBLE), 0.5) AS median_amount,
         stddev_samp(CAST(v AS DOUBLE)) AS sd, avg(CAST(v AS DOUBLE)) AS mean,
         CAST(count(DISTINCT month) AS BIGINT) AS months_active,
         max(transaction_date) AS last_date
  FROM v GROUP BY ALL
),
c AS (
  SELECT *, CASE WHEN sd IS NULL THEN 1.0 ELSE 1.0 - least(1.0, coalesce(sd / nullif(mean, 0), 1.0)) END AS consistency
  FROM a
)
SELECT household_id, merchant, category, lifetime, spend_90d, spend_365d, txn_count, median_amount, consistency,
       months_active, last_date,
       CAST(row_number() OVER (PARTITION BY household_id ORDER BY lifetime DESC, merchant ASC NULLS LAST,
                                                                 category ASC NULLS LAST) AS INT) AS rank,
       100.0 * CAST(lifetime AS DOUBLE) / nullif(CAST(sum(lifetime) OVER (PARTITION BY household_id) AS DOUBLE), 0) AS share_pct,
       txn_count * 5 >= months_active * 4 AND consistency > 0.85
         AND last_date >= (SELECT d FROM as_of) - INTERVAL 90 DAY AS subscription_like
FROM c
