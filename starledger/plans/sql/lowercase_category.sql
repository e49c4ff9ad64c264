SELECT 'account_type' AS source, account_type AS raw_value, lower(trim(account_type, ' ')) AS category
FROM (SELECT DISTINCT account_type FROM account_feed WHERE account_type IS NOT NULL)
UNION ALL
SELECT 'transaction_type' AS source, transaction_type AS raw_value, lower(transaction_type) AS category
FROM (SELECT DISTINCT transaction_type FROM txn_feed WHERE transaction_type IS NOT NULL)
