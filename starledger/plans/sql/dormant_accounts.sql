-- with: star_base
SELECT a.account_id, a.customer_id, max(f.transaction_date) AS last_transaction_date
FROM dim_accounts a LEFT JOIN fact_transactions f ON f.dim_account_id = a.dim_account_id
GROUP BY a.account_id, a.customer_id
HAVING max(f.transaction_date) IS NULL OR max(f.transaction_date) < DATE '2024-10-01'
