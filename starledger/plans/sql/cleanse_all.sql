-- with: star_base
SELECT 'int_customers' AS table_name, count(*) AS row_count, CAST(NULL AS DECIMAL(38, 2)) AS amount_total FROM int_customers
UNION ALL SELECT 'int_accounts', count(*), CAST(sum(balance) AS DECIMAL(38, 2)) FROM int_accounts
UNION ALL SELECT 'int_transactions', count(*), CAST(sum(amount) AS DECIMAL(38, 2)) FROM int_transactions
