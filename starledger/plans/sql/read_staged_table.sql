SELECT 'stg_accounts' AS table_name, count(*) AS row_count FROM account_feed
WHERE starts_with(source_file, 'accounts') AND ends_with(source_file, '.csv')
UNION ALL SELECT 'stg_transactions', 0
