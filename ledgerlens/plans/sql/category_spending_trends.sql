WITH {{FACT}},
m AS (
  SELECT household_id, month, category, subcategory, store, CAST(sum(spend_v) AS DECIMAL(18,2)) AS amount
  FROM flows WHERE spend_v IS NOT NULL GROUP BY ALL
),
w AS (
  SELECT *,
    lag(amount) OVER g AS prev,
    avg(CAST(amount AS DOUBLE)) OVER (g ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3,
    100.0 * CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY household_id, month) AS DOUBLE) AS share_pct,
    CAST(rank() OVER (PARTITION BY household_id, month ORDER BY amount DESC) AS INT) AS rank,
    stddev_samp(CAST(amount AS DOUBLE)) OVER (PARTITION BY household_id, category, subcategory, store)
      / avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY household_id, category, subcategory, store) AS volatility
  FROM m
  WINDOW g AS (PARTITION BY household_id, category, subcategory, store ORDER BY month)
),
x AS (
  SELECT w.*, CASE WHEN prev <> 0 THEN 100.0 * CAST(w.amount - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS mom_pct,
         y.amount AS yoy_amount
  FROM w LEFT JOIN m y
    ON y.household_id = w.household_id AND y.category = w.category AND y.subcategory = w.subcategory
   AND y.store IS NOT DISTINCT FROM w.store AND y.month + INTERVAL 12 MONTH = w.month
)
SELECT household_id, month, category, subcategory, store, amount, mom_pct, avg3, yoy_amount, share_pct, rank,
       volatility,
       CASE WHEN volatility IS NULL THEN NULL WHEN volatility < 0.25 THEN 'low' WHEN volatility < 0.5 THEN 'medium'
            ELSE 'high' END AS volatility_band,
       CASE WHEN mom_pct > 20 THEN 'surging' WHEN mom_pct > 5 THEN 'rising' WHEN mom_pct < -20 THEN 'falling'
            WHEN mom_pct < -5 THEN 'easing' ELSE 'stable' END AS trend
FROM x
