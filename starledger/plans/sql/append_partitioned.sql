SELECT NULLIF(t.transaction_date, '') AS transaction_date, count(*) AS row_count
FROM txn_feed t JOIN feed_files f ON f.file_name = t.source_file
WHERE starts_with(t.source_file, 'transactions') AND ends_with(t.source_file, '.csv')
GROUP BY 1
