WITH stated AS (
    SELECT household_id, bank_name, lower(account_name) AS account_name, specific_date, is_asset, is_liquid_asset, is_loan, is_homeloan, is_debt
    FROM balance_anchors
    QUALIFY row_number() OVER (PARTITION BY household_id, bank_name, lower(account_name), specific_date ORDER BY anchor_id DESC) = 1
), flagged AS (
    SELECT *, concat_ws(',', coalesce(is_asset::VARCHAR, '?'), coalesce(is_liquid_asset::VARCHAR, '?'), coalesce(is_loan::VARCHAR, '?'),
                        coalesce(is_homeloan::VARCHAR, '?'), coalesce(is_debt::VARCHAR, '?')) AS flags
    FROM stated
), opened AS (
    SELECT * FROM flagged
    QUALIFY flags IS DISTINCT FROM lag(flags) OVER (PARTITION BY household_id, bank_name, account_name ORDER BY specific_date)
), ended AS (
    SELECT *, lead(specific_date) OVER (PARTITION BY household_id, bank_name, account_name ORDER BY specific_date) AS valid_to FROM opened
)
SELECT household_id, bank_name, account_name, specific_date AS valid_from, valid_to, valid_to IS NULL AS is_current,
       is_asset, is_liquid_asset, is_loan, is_homeloan, is_debt
FROM ended
