SELECT c.customer_id, c.first_name, c.last_name, c.date_of_birth, c.address, c.city, c.state, c.zip,
  CASE WHEN f.landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN TIMESTAMP '2024-07-01 00:00:00'
       ELSE TIMESTAMP '2025-01-01 00:00:00' END AS ingestion_timestamp,
  c.source_file,
  CASE WHEN f.landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN NULL ELSE '2' END AS feed_version
FROM customer_feed c JOIN feed_files f ON f.file_name = c.source_file
WHERE starts_with(c.source_file, 'customers') AND ends_with(c.source_file, '.csv')
