-- Grocery rows: money out at one of the household's grocery stores.
stores AS (
  SELECT household_id, store_key, min(trim(store_name)) AS store_name FROM (
    SELECT household_id, s AS store_name, lower(trim(s)) AS store_key
    FROM (SELECT household_id, unnest(grocery_stores) AS s FROM household_settings))
  WHERE store_key <> '' GROUP BY ALL
),
grocery AS (
  SELECT f.*, s.store_key, s.store_name, abs(f.transaction_amount) AS value
  FROM flows f JOIN stores s ON f.household_id = s.household_id AND lower(trim(f.store)) = s.store_key
  WHERE f.transaction_amount < 0
),
store_spend AS (
  SELECT household_id, month, store, spend, visits, CAST(spend AS DOUBLE) / visits AS mean_ticket,
         100.0 * CAST(spend AS DOUBLE) / nullif(CAST(sum(spend) OVER (PARTITION BY household_id, month) AS DOUBLE), 0) AS share_pct
  FROM (SELECT household_id, month, store_name AS store, CAST(sum(value) AS DECIMAL(18,2)) AS spend,
               CAST(count(*) AS BIGINT) AS visits FROM grocery GROUP BY ALL)
)
