SELECT d AS transaction_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM (
  SELECT DISTINCT CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) AS d FROM txn_feed
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
WHERE d IS NOT NULL
