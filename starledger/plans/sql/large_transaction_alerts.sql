-- with: star_base
SELECT transaction_id, dim_account_id, dim_customer_id, amount, transaction_date
FROM fact_transactions WHERE abs(amount) >= 10000
