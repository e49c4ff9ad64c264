SELECT DISTINCT transaction_type FROM txn_feed WHERE transaction_type IS NOT NULL
