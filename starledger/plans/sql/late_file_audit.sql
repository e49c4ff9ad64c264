-- Same day-by-day simulation as replay_daily_ingest; files never selected, with the mark at the
-- start of the first run after they landed.
WITH RECURSIVE files AS (
  SELECT CASE WHEN starts_with(file_name, 'accounts') THEN 'accounts'
              WHEN starts_with(file_name, 'customers') THEN 'customers'
              ELSE 'transactions' END AS feed, file_name, landed_at
  FROM feed_files
  WHERE ends_with(file_name, '.csv')
    AND (starts_with(file_name, 'accounts') OR starts_with(file_name, 'customers') OR starts_with(file_name, 'transactions'))
),
days AS (
  SELECT CAST(d AS DATE) AS run_date, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS run_at,
         CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS i
  FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)
),
state(feed, i, mark) AS (
  SELECT feed, 0, CAST(NULL AS VARCHAR) FROM (VALUES ('accounts'), ('customers'), ('transactions')) v(feed)
  UNION ALL
  SELECT s.feed, s.i + 1,
    COALESCE((SELECT max(f.file_name) FROM files f, days d
              WHERE d.i = s.i + 1 AND f.feed = s.feed AND f.landed_at < d.run_at
                AND (s.mark IS NULL OR f.file_name > s.mark)), s.mark)
  FROM state s WHERE s.i < (SELECT max(i) FROM days)
),
selected AS (
  SELECT DISTINCT f.feed, f.file_name, f.landed_at
  FROM state s
  JOIN days d ON d.i = s.i + 1
  JOIN files f ON f.feed = s.feed AND f.landed_at < d.run_at AND (s.mark IS NULL OR f.file_name > s.mark)
)
SELECT f.feed, f.file_name, f.landed_at AT TIME ZONE 'UTC' AS landed_at,
  (SELECT s.mark FROM state s JOIN days d ON d.i = s.i + 1
   WHERE s.feed = f.feed AND d.run_at > f.landed_at ORDER BY d.i LIMIT 1) AS mark
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM selected x WHERE x.feed = f.feed AND x.file_name = f.file_name AND x.landed_at = f.landed_at)
