SELECT source, raw_value,
  CASE WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(raw_value, '%Y-%m-%d') AS DATE) END AS parsed
FROM (
  SELECT DISTINCT 'date_of_birth' AS source, date_of_birth AS raw_value FROM customer_feed WHERE date_of_birth IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'opening_date', opening_date FROM account_feed WHERE opening_date IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'transaction_date', transaction_date FROM txn_feed WHERE transaction_date IS NOT NULL)
