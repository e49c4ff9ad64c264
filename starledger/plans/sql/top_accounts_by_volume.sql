-- with: star_base
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, account_id ASC) AS INTEGER) AS volume_rank,
       account_id, txn_count, amount_total
FROM (
  SELECT a.account_id, count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(38, 2)) AS amount_total
  FROM fact_transactions f JOIN dim_accounts a ON f.dim_account_id = a.dim_account_id
  GROUP BY a.account_id)
ORDER BY txn_count DESC, account_id ASC
LIMIT 10
