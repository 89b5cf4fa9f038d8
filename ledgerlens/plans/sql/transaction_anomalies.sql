WITH {{FACT}},
r AS (
  SELECT household_id, primary_key, transaction_date, abs(transaction_amount) AS amount,
         coalesce(upper(nullif(trim(transaction_description), '')), upper(nullif(trim(memo), ''))) AS merchant
  FROM flows
  WHERE vendor_v IS NOT NULL AND NOT coalesce(is_income_transaction, false) AND transaction_date <= (SELECT d FROM as_of)
),
days AS (
  SELECT household_id, merchant, transaction_date, count(*) AS n, sum(amount) AS s, sum(amount * amount) AS ss,
         min(amount) AS low, max(amount) AS high
  FROM r GROUP BY ALL
),
w AS (
  SELECT household_id, merchant, transaction_date, sum(n) OVER g AS wn, sum(s) OVER g AS ws, sum(ss) OVER g AS wss,
         min(low) OVER g AS low, max(high) OVER g AS high
  FROM days WINDOW g AS (PARTITION BY household_id, merchant ORDER BY transaction_date
                         RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND CURRENT ROW)
),
st AS (
  -- Equal amounts have exactly their own value as mean and no deviation.
  SELECT *, CASE WHEN low = high THEN CAST(low AS DOUBLE) ELSE CAST(ws AS DOUBLE) / wn END AS window_mean,
         CASE WHEN low = high THEN 0.0
              ELSE sqrt(greatest(0.0, (CAST(wss AS DOUBLE) - CAST(ws AS DOUBLE) * (CAST(ws AS DOUBLE) / wn)) / wn)) END AS window_sd
  FROM w
),
j AS (
  SELECT r.household_id, r.primary_key, r.merchant, r.transaction_date, r.amount, CAST(st.wn AS BIGINT) AS window_n,
         st.window_mean, st.window_sd
  FROM r JOIN st ON st.household_id = r.household_id AND st.merchant IS NOT DISTINCT FROM r.merchant
   AND st.transaction_date = r.transaction_date
),
k AS (
  SELECT *, CASE WHEN window_sd <> 0 THEN (CAST(amount AS DOUBLE) - window_mean) / window_sd END AS z_score,
         window_n >= 3 AND (CAST(amount AS DOUBLE) > window_mean + 2.0 * window_sd OR CAST(amount AS DOUBLE) > 1.5 * window_mean) AS is_anomaly,
         100.0 * (CAST(amount AS DOUBLE) - window_mean) / nullif(window_mean, 0) AS excess
  FROM j
)
SELECT household_id, primary_key, merchant, transaction_date, amount, window_n, window_mean, window_sd, z_score, is_anomaly,
       CASE WHEN excess >= 150 THEN 'critical' WHEN excess >= 100 THEN 'high' WHEN excess >= 50 THEN 'medium'
            ELSE 'low' END AS severity
FROM k
WHERE is_anomaly OR (transaction_date > (SELECT d FROM as_of) - INTERVAL 3 MONTH AND transaction_date <= (SELECT d FROM as_of))
