-- Shared building blocks (DuckDB): cleansed tables and star schema over the landing tables
-- customer_feed, account_feed, txn_feed, with run timestamp 2025-01-01 00:00:00 UTC, the default
-- allowed account types, and the sample HMAC key `test_salt`, whose RFC 2104 inner and outer
-- pads are the two hex literals below.
cust_surv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trim(customer_id, ' ')
      ORDER BY source_file DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST,
               last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST,
               city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST) AS rn
    FROM customer_src
    WHERE starts_with(source_file, 'customers') AND ends_with(source_file, '.csv'))
  WHERE rn = 1
),
int_customers AS (
  SELECT
    trim(customer_id, ' ') AS customer_id,
    sha256(unhex('28392f28032f3d30285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
      || unhex(sha256(unhex('425345426945575a4236363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636')
      || encode(trim(first_name, ' '))))) AS first_name,
    sha256(unhex('28392f28032f3d30285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
      || unhex(sha256(unhex('425345426945575a4236363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636')
      || encode(trim(last_name, ' '))))) AS last_name,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
    CASE WHEN length(trim(address, ' ')) <= 4 THEN repeat('*', length(trim(address, ' ')))
         ELSE left(trim(address, ' '), 2) || repeat('*', length(trim(address, ' ')) - 4) || right(trim(address, ' '), 2)
    END AS address,
    trim(city, ' ') AS city,
    trim(state, ' ') AS state,
    regexp_replace(trim(zip, ' '), '[^0-9]', '', 'g') AS zip_code,
    TIMESTAMP '2025-01-01 00:00:00' AS processed_timestamp
  FROM cust_surv
),
acc_surv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trim(account_id, ' ')
      ORDER BY source_file DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST,
               account_type DESC NULLS LAST, opening_date DESC NULLS LAST, balance DESC NULLS LAST) AS rn
    FROM account_src
    WHERE starts_with(source_file, 'accounts') AND ends_with(source_file, '.csv'))
  WHERE rn = 1
),
acc_norm AS (
  SELECT
    trim(account_id, ' ') AS account_id,
    trim(customer_id, ' ') AS customer_id,
    lower(trim(account_type, ' ')) AS account_type,
    CASE WHEN regexp_full_match(opening_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(opening_date, '%Y-%m-%d') AS DATE) END AS opening_date,
    CASE WHEN regexp_full_match(trim(balance, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(balance, ' ') AS DECIMAL(38, 22)) END AS balance,
    TIMESTAMP '2025-01-01 00:00:00' AS processed_timestamp
  FROM acc_surv
),
int_accounts AS (
  SELECT * FROM acc_norm
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND opening_date IS NOT NULL
    AND balance IS NOT NULL AND account_type IN ('savings', 'checking', 'loan', 'investment')
),
txn_surv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY source_file DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST,
               transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
               description DESC NULLS LAST) AS rn
    FROM txn_src
    WHERE starts_with(source_file, 'transactions') AND ends_with(source_file, '.csv'))
  WHERE rn = 1
),
int_transactions AS (
  SELECT
    transaction_id,
    account_id,
    lower(transaction_type) AS transaction_type,
    COALESCE(CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(38, 22)) END, CAST(0 AS DECIMAL(38, 22))) AS amount,
    COALESCE(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END, DATE '2025-01-01') AS transaction_date,
    TIMESTAMP '2025-01-01 00:00:00' AS processed_timestamp
  FROM txn_surv
),
dim_customers AS (
  SELECT sha256(customer_id) AS dim_customer_id, customer_id, first_name, last_name, date_of_birth,
         city, state, zip_code, processed_timestamp
  FROM int_customers
),
dim_accounts AS (
  SELECT sha256(account_id) AS dim_account_id, account_id, customer_id, account_type, opening_date,
         balance, processed_timestamp
  FROM int_accounts
),
dim_date AS (
  SELECT strftime(transaction_date, '%Y%m%d') AS dim_date_id, transaction_date AS date,
         CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(day(transaction_date) AS INTEGER) AS day
  FROM (SELECT DISTINCT transaction_date FROM int_transactions)
),
dim_transaction_type AS (
  SELECT sha256(transaction_type) AS dim_transaction_type_id, transaction_type
  FROM (SELECT DISTINCT transaction_type FROM int_transactions WHERE transaction_type IS NOT NULL)
),
fact_transactions AS (
  SELECT
    sha256(t.transaction_id) AS fact_transaction_id,
    t.transaction_id,
    y.dim_transaction_type_id,
    a.dim_account_id,
    c.dim_customer_id,
    d.dim_date_id,
    t.amount,
    t.transaction_date,
    TIMESTAMP '2025-01-01 00:00:00' AS processed_timestamp
  FROM int_transactions t
  LEFT JOIN dim_accounts a ON t.account_id = a.account_id
  LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
  LEFT JOIN dim_date d ON t.transaction_date = d.date
  LEFT JOIN dim_transaction_type y ON t.transaction_type = y.transaction_type
)
