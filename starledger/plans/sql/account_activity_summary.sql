-- with: star_base
SELECT a.account_id, count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(38, 2)) AS amount_total,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date
FROM fact_transactions f JOIN dim_accounts a ON f.dim_account_id = a.dim_account_id
GROUP BY a.account_id
