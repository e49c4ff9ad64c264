SELECT file_id,
  CASE WHEN starts_with(file_name, 'accounts') THEN 'accounts'
       WHEN starts_with(file_name, 'customers') THEN 'customers'
       ELSE 'transactions' END AS feed,
  file_name, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM feed_files
WHERE ends_with(file_name, '.csv')
  AND (starts_with(file_name, 'accounts') OR starts_with(file_name, 'customers') OR starts_with(file_name, 'transactions'))
