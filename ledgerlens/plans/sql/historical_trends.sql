WITH {{FACT}},
st AS (
  SELECT household_id, list_filter(list_transform(income_streams, lambda w: upper(trim(w))), lambda w: w <> '') AS streams
  FROM household_settings
),
r AS (
  SELECT f.household_id, f.month, f.transaction_amount AS a,
         coalesce(len(list_filter(st.streams, lambda w: contains(upper(coalesce(f.memo, '')), w))) > 0, false) AS named
  FROM flows f LEFT JOIN st USING (household_id)
),
m AS (
  SELECT household_id, month,
         CAST(coalesce(sum(a) FILTER (WHERE a > 0), 0) AS DECIMAL(18,2)) AS gross_in,
         CAST(coalesce(sum(abs(a)) FILTER (WHERE a < 0), 0) AS DECIMAL(18,2)) AS gross_out,
         CAST(coalesce(sum(a) FILTER (WHERE a > 0 AND named), 0) AS DECIMAL(18,2)) AS stream_income
  FROM r GROUP BY ALL
),
y AS (
  SELECT household_id, yr, mean_in, lag(mean_in) OVER (PARTITION BY household_id ORDER BY yr) AS prev
  FROM (SELECT household_id, year(month) AS yr, avg(CAST(gross_in AS DOUBLE)) AS mean_in FROM m GROUP BY ALL)
)
SELECT m.household_id, m.month, gross_in, gross_out, stream_income, y.mean_in AS yearly_mean_in,
       CASE WHEN y.prev <> 0 THEN 100.0 * (y.mean_in / y.prev - 1.0) END AS growth_pct
FROM m JOIN y ON y.household_id = m.household_id AND y.yr = year(m.month)
