WITH files AS (
  SELECT CASE WHEN starts_with(file_name, 'accounts') THEN 'accounts'
              WHEN starts_with(file_name, 'customers') THEN 'customers'
              ELSE 'transactions' END AS feed, file_name, landed_at
  FROM feed_files
  WHERE ends_with(file_name, '.csv')
    AND (starts_with(file_name, 'accounts') OR starts_with(file_name, 'customers') OR starts_with(file_name, 'transactions'))
)
SELECT f.feed, f.file_name, f.landed_at AT TIME ZONE 'UTC' AS landed_at,
  CAST(try_strptime(NULLIF(regexp_extract(f.file_name, '_([0-9]{8})_', 1), ''), '%Y%m%d') AS DATE) AS name_date,
  CAST(date_diff('day', CAST(try_strptime(NULLIF(regexp_extract(f.file_name, '_([0-9]{8})_', 1), ''), '%Y%m%d') AS DATE),
                 CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lateness_days,
  (SELECT max(g.file_name) FROM files g
   WHERE g.feed = f.feed AND g.landed_at < f.landed_at AND g.file_name > f.file_name) AS overtaken_by
FROM files f
