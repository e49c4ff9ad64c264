SELECT 'customer_feed' AS table_name, count(*) AS row_count FROM customer_feed
UNION ALL SELECT 'account_feed', count(*) FROM account_feed
UNION ALL SELECT 'txn_feed', count(*) FROM txn_feed
UNION ALL SELECT 'feed_files', count(*) FROM feed_files
