SELECT transaction_id, count(*) AS copies,
  count(DISTINCT {'a': account_id, 'd': transaction_date, 't': transaction_type, 'm': amount, 'x': description}) AS versions,
  count(DISTINCT source_file) AS files
FROM txn_feed
WHERE starts_with(source_file, 'transactions') AND ends_with(source_file, '.csv') AND transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
