SELECT 'accounts' AS feed, max(source_file) AS mark FROM account_feed
  WHERE starts_with(source_file, 'accounts') AND ends_with(source_file, '.csv')
UNION ALL
SELECT 'customers', max(source_file) FROM customer_feed
  WHERE starts_with(source_file, 'customers') AND ends_with(source_file, '.csv')
UNION ALL
SELECT 'transactions', max(source_file) FROM txn_feed
  WHERE starts_with(source_file, 'transactions') AND ends_with(source_file, '.csv')
