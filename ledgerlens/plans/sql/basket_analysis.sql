WITH {{FACT}},
{{CTE:grocery_ctes}},
orders AS (
  SELECT household_id, store_key, transaction_date, sum(value) AS order_value FROM grocery GROUP BY ALL
),
med AS (
  SELECT household_id, store_key, quantile_cont(CAST(order_value AS DOUBLE), 0.5) AS median FROM orders GROUP BY ALL
),
o AS (
  SELECT o.*, CAST(o.order_value AS DOUBLE) >= m.median AS main,
         CAST(date_trunc('month', o.transaction_date) AS DATE) AS month
  FROM orders o JOIN med m USING (household_id, store_key)
)
SELECT household_id, month, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE main) AS BIGINT) AS main_orders,
       CAST(count(*) FILTER (WHERE NOT main) AS BIGINT) AS topup_orders,
       CAST(coalesce(sum(order_value) FILTER (WHERE main), 0) AS DECIMAL(18,2)) AS main_value,
       CAST(coalesce(sum(order_value) FILTER (WHERE NOT main), 0) AS DECIMAL(18,2)) AS topup_value,
       avg(CAST(order_value AS DOUBLE)) AS avg_order_value
FROM o GROUP BY ALL
