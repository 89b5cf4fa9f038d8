-- Common table expressions that rebuild the transaction fact in plain SQL:
-- latest extract per bank key, quarantine of rows without date or amount,
-- patches, rule matching on distinct match tuples, running balance and the
-- shift to each account's latest anchor.
rows_in AS (
  SELECT household_id, bank_name, account_name, extract_date, line_number, transaction_date,
         transaction_amount, memo, transaction_description, transaction_type, sender, recipient,
         primary_key, loaded_at
  FROM ledger_rows
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, bank_name, account_name, primary_key
                                 ORDER BY extract_date DESC NULLS LAST, line_number DESC NULLS LAST,
                                          loaded_at DESC NULLS LAST,
                                          (transaction_date IS NULL)::INT + (transaction_amount IS NULL)::INT
                                          + (memo IS NULL)::INT, transaction_date NULLS LAST,
                                          transaction_amount NULLS LAST, memo NULLS LAST,
                                          transaction_description NULLS LAST, transaction_type NULLS LAST,
                                          sender NULLS LAST, recipient NULLS LAST) AS rn
    FROM rows_in) WHERE rn = 1
),
patches_in AS (
  SELECT household_id, bank_name, account_name, CAST(NULL AS VARCHAR) AS extract_date, line_number,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{8}') THEN CAST(try_strptime(trim(date), '%Y%m%d') AS DATE)
              ELSE TRY_CAST(trim(date) AS DATE) END AS transaction_date,
         CAST(amount AS DECIMAL(18,2)) AS transaction_amount, memo, memo AS transaction_description,
         CAST(NULL AS VARCHAR) AS transaction_type, CAST(NULL AS VARCHAR) AS sender,
         CAST(NULL AS VARCHAR) AS recipient, printf('patch-%019d', patch_id) AS primary_key,
         CAST(NULL AS TIMESTAMP) AS loaded_at
  FROM ledger_patches
),
good AS (
  SELECT * FROM merged WHERE transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
  UNION ALL
  SELECT * FROM patches_in WHERE transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
),
rules_p AS (
  SELECT rule_id AS r_rule_id, household_id AS r_household_id,
         lower(nullif(trim(account_name), '')) AS r_account,
         upper(nullif(trim(sender), '')) AS r_sender,
         upper(nullif(trim(recipient), '')) AS r_recipient,
         upper(nullif(trim(transaction_type), '')) AS r_type,
         nullif(trim(transaction_description), '') AS r_pattern,
         category AS r_category, subcategory AS r_subcategory,
         nullif(trim(store), '') AS r_store, nullif(trim(internal_indicator), '') AS r_ii
  FROM category_rules
),
rules_r AS (
  SELECT *, CAST(r_account IS NOT NULL AS INT) + CAST(r_sender IS NOT NULL AS INT)
            + CAST(r_recipient IS NOT NULL AS INT) + CAST(r_type IS NOT NULL AS INT)
            + CAST(r_pattern IS NOT NULL AS INT) AS r_spec,
         coalesce(length(r_pattern), 0) AS r_plen
  FROM rules_p
),
good_m AS (
  SELECT *, upper(nullif(trim(sender), '')) AS m_sender, upper(nullif(trim(recipient), '')) AS m_recipient,
         upper(nullif(trim(transaction_type), '')) AS m_type,
         lower(coalesce(nullif(trim(transaction_description), ''), nullif(trim(memo), ''))) AS m_text
  FROM good
),
tuples AS (
  SELECT DISTINCT household_id, bank_name, account_name, m_sender, m_recipient, m_type, m_text FROM good_m
),
hits AS (
  SELECT t.*, r.* FROM tuples t JOIN rules_r r
    ON r.r_spec > 0
   AND (r.r_household_id IS NULL OR r.r_household_id = t.household_id)
   AND (r.r_account IS NULL OR lower(trim(t.account_name)) = r.r_account)
   AND (r.r_sender IS NULL OR t.m_sender = r.r_sender)
   AND (r.r_recipient IS NULL OR t.m_recipient = r.r_recipient)
   AND (r.r_type IS NULL OR t.m_type = r.r_type)
   AND (r.r_pattern IS NULL OR (t.m_text IS NOT NULL AND t.m_text LIKE lower('%' || r.r_pattern || '%')))
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, bank_name, account_name, m_sender, m_recipient,
                                              m_type, m_text
                                 ORDER BY r_spec DESC, r_plen DESC, r_rule_id ASC) AS rn
    FROM hits) WHERE rn = 1
),
categorised AS (
  SELECT g.household_id, g.bank_name, g.account_name, g.extract_date, g.line_number, g.transaction_date,
         g.transaction_amount, g.memo, g.transaction_description, g.transaction_type, g.sender, g.recipient,
         g.primary_key, g.loaded_at,
         w.r_rule_id AS rule_id,
         CASE WHEN w.r_rule_id IS NULL THEN 'Uncategorized' ELSE w.r_category END AS category,
         CASE WHEN w.r_rule_id IS NULL THEN 'Uncategorized' ELSE w.r_subcategory END AS subcategory,
         w.r_store AS store, w.r_ii AS internal_indicator
  FROM good_m g LEFT JOIN winners w
    ON g.household_id = w.household_id AND g.bank_name = w.bank_name AND g.account_name = w.account_name
   AND g.m_sender IS NOT DISTINCT FROM w.m_sender AND g.m_recipient IS NOT DISTINCT FROM w.m_recipient
   AND g.m_type IS NOT DISTINCT FROM w.m_type AND g.m_text IS NOT DISTINCT FROM w.m_text
),
typed AS (
  SELECT *,
    CASE WHEN coalesce(lower(trim(internal_indicator)) = 'internal' OR category = 'Internal', false) THEN 'Internal'
         WHEN category = 'Property' THEN 'Capital'
         WHEN category = 'Salary' THEN 'Income'
         WHEN category IN ('Mortgage', 'Bank Transaction') THEN 'Financial'
         WHEN category = 'Uncategorized' THEN 'Unclassified'
         ELSE 'Expense' END AS category_type
  FROM categorised
),
anchor_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT household_id, bank_name, lower(trim(account_name)) AS a_account, specific_date AS anchor_date,
           account_balance AS anchor_balance, anchor_id, is_asset, is_liquid_asset, is_loan, is_homeloan, is_debt,
           row_number() OVER (PARTITION BY household_id, bank_name, lower(trim(account_name))
                              ORDER BY specific_date DESC, anchor_id DESC) AS rn
    FROM balance_anchors) WHERE rn = 1
),
ran AS (
  SELECT t.*, a.anchor_date, a.anchor_balance,
         CAST(sum(t.transaction_amount) OVER (
           PARTITION BY t.household_id, t.bank_name, t.account_name
           ORDER BY t.transaction_date, t.extract_date NULLS FIRST, t.line_number, t.primary_key
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_balance
  FROM typed t LEFT JOIN anchor_latest a
    ON t.household_id = a.household_id AND t.bank_name = a.bank_name AND lower(trim(t.account_name)) = a.a_account
),
shifted AS (
  SELECT *, last_value(CASE WHEN transaction_date <= anchor_date THEN running_balance END IGNORE NULLS) OVER (
           PARTITION BY household_id, bank_name, account_name
           ORDER BY transaction_date, extract_date NULLS FIRST, line_number, primary_key
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS at_anchor
  FROM ran
),
fact AS (
  SELECT household_id, bank_name, account_name, primary_key, transaction_date, line_number, extract_date,
         transaction_amount,
         CAST(running_balance + CASE WHEN anchor_balance IS NULL THEN 0
                                     ELSE anchor_balance - coalesce(at_anchor, 0) END AS DECIMAL(18,2)) AS account_balance,
         running_balance, memo, transaction_description, transaction_type, sender, recipient, category, subcategory,
         store, category_type, category_type = 'Internal' AS is_internal_transfer,
         category_type = 'Income' AS is_income_transaction, category_type = 'Capital' AS is_property_transaction,
         category_type = 'Financial' AS is_financial_service,
         CASE WHEN transaction_amount > 0 THEN 'Debit' ELSE 'Credit' END AS transaction_direction, rule_id,
         CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM shifted
),
complete AS (
  SELECT household_id, max(transaction_date) AS max_date,
         CASE WHEN last_day(max(transaction_date)) = max(transaction_date)
              THEN CAST(date_trunc('month', max(transaction_date)) AS DATE)
              ELSE CAST(date_trunc('month', max(transaction_date)) - INTERVAL 1 MONTH AS DATE) END AS complete_month
  FROM fact GROUP BY household_id
),
as_of AS (
  SELECT max(transaction_date) AS d FROM ledger_rows
),
flows AS (
  SELECT *,
    CASE WHEN NOT coalesce(is_property_transaction, false)
              AND (coalesce(is_income_transaction, false)
                   OR (transaction_amount > 0 AND NOT coalesce(is_internal_transfer, false)))
         THEN transaction_amount END AS income_v,
    CASE WHEN transaction_amount < 0 AND NOT coalesce(is_internal_transfer, false)
              AND NOT coalesce(is_property_transaction, false) THEN abs(transaction_amount) END AS outflow_v,
    CASE WHEN transaction_amount < 0 AND NOT coalesce(is_income_transaction, false)
              AND NOT coalesce(is_internal_transfer, false) AND NOT coalesce(is_financial_service, false)
         THEN abs(transaction_amount) END AS spend_v,
    CASE WHEN transaction_amount < 0 AND NOT coalesce(is_internal_transfer, false)
              AND NOT coalesce(is_property_transaction, false) AND NOT coalesce(is_financial_service, false)
         THEN abs(transaction_amount) END AS vendor_v
  FROM fact
),
mbs_m AS (
  SELECT household_id, CAST(date_trunc('month', transaction_date) AS DATE) AS budget_month,
         CAST(coalesce(sum(income_v), 0) AS DECIMAL(18,2)) AS total_income,
         CAST(coalesce(sum(outflow_v), 0) AS DECIMAL(18,2)) AS total_expenses,
         CAST(count(*) FILTER (WHERE income_v > 0) AS BIGINT) AS income_count,
         CAST(count(*) FILTER (WHERE outflow_v > 0) AS BIGINT) AS expense_count,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE category = 'Mortgage'), 0) AS DECIMAL(18,2)) AS mortgage_expenses,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE category = 'Household & Services'), 0) AS DECIMAL(18,2)) AS household_expenses,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE category = 'Food & Drink'), 0) AS DECIMAL(18,2)) AS food_expenses,
         CAST(coalesce(sum(outflow_v) FILTER (WHERE category = 'Family & Kids'), 0) AS DECIMAL(18,2)) AS family_expenses
  FROM flows GROUP BY 1, 2
),
mbs_w AS (
  SELECT mbs_m.*, CAST(total_income - total_expenses AS DECIMAL(18,2)) AS net_cash_flow,
         lag(total_expenses) OVER (PARTITION BY household_id ORDER BY budget_month) AS prev_total_expenses,
         avg(CAST(total_expenses AS DOUBLE)) OVER (PARTITION BY household_id ORDER BY budget_month
                                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3_expenses,
         CAST(sum(total_income) OVER (PARTITION BY household_id, year(budget_month) ORDER BY budget_month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd_income,
         CAST(sum(total_expenses) OVER (PARTITION BY household_id, year(budget_month) ORDER BY budget_month
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd_expenses
  FROM mbs_m
),
mbs AS (
SELECT w.household_id, budget_month, strftime(budget_month, '%Y-%m') AS budget_year_month, total_income,
       total_expenses, net_cash_flow, income_count, expense_count, mortgage_expenses, household_expenses,
       food_expenses, family_expenses,
       CASE WHEN total_income > 0 THEN 100.0 * CAST(net_cash_flow AS DOUBLE) / CAST(total_income AS DOUBLE) ELSE 0.0 END AS savings_rate_pct,
       CASE WHEN total_income > 0 THEN 100.0 * CAST(total_expenses AS DOUBLE) / CAST(total_income AS DOUBLE) ELSE 0.0 END AS expense_ratio_pct,
       prev_total_expenses, avg3_expenses, ytd_income, ytd_expenses
FROM mbs_w w JOIN complete c ON w.household_id = c.household_id
WHERE budget_month <= c.complete_month
)
,
accdim AS (
  SELECT acc.household_id, acc.bank_name, acc.account_name, account_type,
         CASE WHEN a.anchor_id IS NOT NULL THEN coalesce(a.is_asset, false)
              ELSE account_type NOT IN ('Mortgage', 'Credit Card') END AS is_asset,
         CASE WHEN a.anchor_id IS NOT NULL THEN coalesce(a.is_loan, false) OR coalesce(a.is_debt, false)
              ELSE account_type IN ('Mortgage', 'Credit Card') END AS is_liability,
         CASE WHEN a.anchor_id IS NOT NULL THEN coalesce(a.is_liquid_asset, false)
              ELSE account_type IN ('Transaction', 'Offset', 'Savings') END AS is_liquid,
         first_date, last_date, transaction_count
  FROM (
    SELECT household_id, bank_name, account_name, min(transaction_date) AS first_date,
           max(transaction_date) AS last_date, CAST(count(*) AS BIGINT) AS transaction_count,
           CASE WHEN lower(account_name) LIKE '%homeloan%' OR lower(account_name) LIKE '%home\_loan%' ESCAPE '\'
                     OR lower(account_name) LIKE '%mortgage%' THEN 'Mortgage'
                WHEN lower(account_name) LIKE '%offset%' THEN 'Offset'
                WHEN lower(account_name) LIKE '%card%' THEN 'Credit Card'
                WHEN lower(account_name) LIKE '%saver%' OR lower(account_name) LIKE '%savings%' THEN 'Savings'
                ELSE 'Transaction' END AS account_type
    FROM fact GROUP BY household_id, bank_name, account_name) acc
  LEFT JOIN anchor_latest a
    ON acc.household_id = a.household_id AND acc.bank_name = a.bank_name AND lower(trim(acc.account_name)) = a.a_account
),
day_agg AS (
  SELECT household_id, bank_name, account_name, transaction_date,
         arg_max(account_balance, (extract_date IS NOT NULL, extract_date, line_number, primary_key)) AS closing_balance,
         CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount < 0), 0) AS DECIMAL(18,2)) AS debit_total,
         CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_amount > 0), 0) AS DECIMAL(18,2)) AS credit_total
  FROM fact WHERE transaction_date <= (SELECT d FROM as_of) GROUP BY ALL
),
cal AS (
  SELECT household_id, bank_name, account_name,
         CAST(unnest(generate_series(min(transaction_date), (SELECT d FROM as_of), INTERVAL 1 DAY)) AS DATE) AS balance_date
  FROM day_agg GROUP BY household_id, bank_name, account_name
),
daily_c AS (
  SELECT c.household_id, c.bank_name, c.account_name, c.balance_date,
         last_value(d.closing_balance IGNORE NULLS) OVER (
           PARTITION BY c.household_id, c.bank_name, c.account_name ORDER BY c.balance_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_balance,
         CAST(coalesce(d.transaction_count, 0) AS BIGINT) AS transaction_count,
         CAST(coalesce(d.debit_total, 0) AS DECIMAL(18,2)) AS debit_total,
         CAST(coalesce(d.credit_total, 0) AS DECIMAL(18,2)) AS credit_total
  FROM cal c LEFT JOIN day_agg d
    ON c.household_id = d.household_id AND c.bank_name = d.bank_name AND c.account_name = d.account_name
   AND c.balance_date = d.transaction_date
),
daily AS (
  SELECT household_id, bank_name, account_name, balance_date, closing_balance,
         CAST(coalesce(closing_balance - lag(closing_balance) OVER (
           PARTITION BY household_id, bank_name, account_name ORDER BY balance_date), 0) AS DECIMAL(18,2)) AS daily_change,
         transaction_count, debit_total, credit_total,
         dayofweek(balance_date) IN (0, 6) AS is_weekend,
         last_day(balance_date) = balance_date AS is_month_end
  FROM daily_c
)
