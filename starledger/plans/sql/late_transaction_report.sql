-- with: star_base
SELECT transaction_id, source_file, transaction_date, file_date, lag_days FROM (
  SELECT transaction_id, source_file,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
    CAST(try_strptime(regexp_extract(source_file, '^transactions_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM txn_surv) s,
  LATERAL (SELECT CAST(date_diff('day', s.transaction_date, s.file_date) AS INTEGER) AS lag_days)
WHERE lag_days > 3
