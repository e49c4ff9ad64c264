WITH files AS (
  SELECT CASE WHEN starts_with(file_name, 'accounts') THEN 'accounts'
              WHEN starts_with(file_name, 'customers') THEN 'customers'
              ELSE 'transactions' END AS feed, file_name, landed_at
  FROM feed_files
  WHERE ends_with(file_name, '.csv')
    AND (starts_with(file_name, 'accounts') OR starts_with(file_name, 'customers') OR starts_with(file_name, 'transactions'))
),
rows_ AS (
  SELECT 'customers' AS feed, source_file, customer_id AS k, date_of_birth AS d, NULL::VARCHAR AS n, false AS has_n FROM customer_feed
  UNION ALL SELECT 'accounts', source_file, account_id, opening_date, balance, true FROM account_feed
  UNION ALL SELECT 'transactions', source_file, transaction_id, transaction_date, amount, true FROM txn_feed
),
per_file AS (
  SELECT feed, source_file, count(*) AS row_count,
    count(*) FILTER (WHERE k IS NULL OR trim(k, ' ') = '') AS null_key_rows,
    count(*) FILTER (WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_strptime(d, '%Y-%m-%d') IS NULL) AS bad_date_rows,
    count(*) FILTER (WHERE has_n AND (n IS NULL OR NOT regexp_full_match(trim(n, ' '), '-?[0-9]+(\.[0-9]+)?'))) AS bad_number_rows
  FROM rows_ GROUP BY feed, source_file
)
SELECT f.feed, f.file_name, f.landed_at AT TIME ZONE 'UTC' AS landed_at,
  COALESCE(p.row_count, 0) AS row_count, COALESCE(p.null_key_rows, 0) AS null_key_rows,
  COALESCE(p.bad_date_rows, 0) AS bad_date_rows, COALESCE(p.bad_number_rows, 0) AS bad_number_rows
FROM files f LEFT JOIN per_file p ON p.feed = f.feed AND p.source_file = f.file_name
