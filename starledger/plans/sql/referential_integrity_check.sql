-- with: star_base
SELECT a.account_id, a.customer_id FROM dim_accounts a
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = a.customer_id)
