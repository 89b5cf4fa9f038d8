WITH {{FACT}}
SELECT f.household_id, f.bank_name, f.account_name, primary_key, transaction_date, transaction_amount, memo,
       a.account_type, a.is_liability, category, subcategory, store, category_type
FROM fact f LEFT JOIN accdim a USING (household_id, bank_name, account_name)
