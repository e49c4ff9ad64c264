-- with: star_base
SELECT t.transaction_id, a.dim_account_id, a.customer_id, c.dim_customer_id
FROM int_transactions t
LEFT JOIN dim_accounts a ON t.account_id = a.account_id
LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
