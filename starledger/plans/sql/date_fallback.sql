SELECT raw_date,
  COALESCE(CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) END, DATE '2025-01-01') AS transaction_date
FROM (SELECT DISTINCT transaction_date AS raw_date FROM txn_feed)
