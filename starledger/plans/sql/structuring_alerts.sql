-- with: star_base
, small AS (
  SELECT a.account_id, f.transaction_date, f.amount
  FROM fact_transactions f JOIN dim_accounts a ON f.dim_account_id = a.dim_account_id
  WHERE f.amount > 0 AND f.amount < 10000)
SELECT d.account_id, d.transaction_date, count(*) AS txn_count, CAST(sum(s.amount) AS DECIMAL(38, 2)) AS window_total
FROM (SELECT DISTINCT account_id, transaction_date FROM small) d
JOIN small s ON s.account_id = d.account_id AND s.transaction_date BETWEEN d.transaction_date - 6 AND d.transaction_date
GROUP BY d.account_id, d.transaction_date
HAVING sum(s.amount) >= 10000
