-- with: star_base
SELECT 'dim_customers' AS table_name, count(*) AS row_count, CAST(NULL AS DECIMAL(38, 2)) AS amount_total FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*), CAST(sum(balance) AS DECIMAL(38, 2)) FROM dim_accounts
UNION ALL SELECT 'dim_date', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM dim_date
UNION ALL SELECT 'dim_transaction_type', count(*), CAST(NULL AS DECIMAL(38, 2)) FROM dim_transaction_type
UNION ALL SELECT 'fact_transactions', count(*), CAST(sum(amount) AS DECIMAL(38, 2)) FROM fact_transactions
