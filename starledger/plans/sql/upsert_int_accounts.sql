-- with: star_base
SELECT a.account_id, a.customer_id, a.account_type, a.opening_date, a.balance,
  CASE WHEN EXISTS (
    SELECT 1 FROM account_feed r JOIN feed_files f ON f.file_name = r.source_file
    WHERE f.landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND starts_with(r.source_file, 'accounts') AND ends_with(r.source_file, '.csv')
      AND trim(r.account_id, ' ') = a.account_id)
  THEN TIMESTAMP '2025-01-01 00:00:00' ELSE TIMESTAMP '2024-07-01 00:00:00' END AS processed_timestamp
FROM int_accounts a
