-- with: star_base
SELECT account_id, customer_id, account_type, opening_date, balance,
  list_filter([
    CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN opening_date IS NULL THEN 'bad_opening_date' END,
    CASE WHEN balance IS NULL THEN 'missing_balance' END,
    CASE WHEN account_type IS NULL OR account_type NOT IN ('savings', 'checking', 'loan', 'investment')
         THEN 'type_not_allowed' END], lambda x: x IS NOT NULL) AS reasons
FROM acc_norm
WHERE NOT (account_id IS NOT NULL AND customer_id IS NOT NULL AND opening_date IS NOT NULL
       AND balance IS NOT NULL AND COALESCE(account_type IN ('savings', 'checking', 'loan', 'investment'), false))
