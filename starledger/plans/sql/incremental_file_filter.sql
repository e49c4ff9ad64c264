-- Feed `transactions` with mark `transactions_20240601_0001.csv`.
SELECT file_id, file_name FROM feed_files
WHERE starts_with(file_name, 'transactions') AND ends_with(file_name, '.csv')
  AND file_name > 'transactions_20240601_0001.csv'
