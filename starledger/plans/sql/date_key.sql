SELECT d AS transaction_date, strftime(d, '%Y%m%d') AS date_key FROM (
  SELECT DISTINCT CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) AS d FROM txn_feed
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
WHERE d IS NOT NULL
