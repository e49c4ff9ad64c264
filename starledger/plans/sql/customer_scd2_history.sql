WITH rows_ AS (
  SELECT *, trim(customer_id, ' ') AS k,
    CAST(try_strptime(regexp_extract(source_file, '^customers_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM customer_feed
  WHERE starts_with(source_file, 'customers') AND ends_with(source_file, '.csv') AND customer_id IS NOT NULL
),
days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY k, file_date
      ORDER BY source_file DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST,
               last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST,
               city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST) AS rn
    FROM rows_ WHERE file_date IS NOT NULL)
  WHERE rn = 1
),
snap AS (
  SELECT k AS customer_id, file_date, trim(address, ' ') AS address, trim(city, ' ') AS city,
         trim(state, ' ') AS state, regexp_replace(trim(zip, ' '), '[^0-9]', '', 'g') AS zip_code
  FROM days
),
flagged AS (
  SELECT *,
    lag(file_date) OVER w IS NULL
    OR lag(address) OVER w IS DISTINCT FROM address OR lag(city) OVER w IS DISTINCT FROM city
    OR lag(state) OVER w IS DISTINCT FROM state OR lag(zip_code) OVER w IS DISTINCT FROM zip_code AS is_start
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY file_date)
),
versions AS (SELECT * FROM flagged WHERE is_start)
SELECT customer_id, file_date AS valid_from,
  lead(file_date) OVER (PARTITION BY customer_id ORDER BY file_date) AS valid_to,
  address, city, state, zip_code,
  lead(file_date) OVER (PARTITION BY customer_id ORDER BY file_date) IS NULL AS is_current
FROM versions
