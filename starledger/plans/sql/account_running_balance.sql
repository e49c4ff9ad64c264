-- with: star_base
SELECT account_id, transaction_date, CAST(day_sum AS DECIMAL(38, 2)) AS day_amount,
       CAST(sum(day_sum) OVER (PARTITION BY account_id ORDER BY transaction_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_total
FROM (
  SELECT a.account_id, f.transaction_date, sum(f.amount) AS day_sum
  FROM fact_transactions f JOIN dim_accounts a ON f.dim_account_id = a.dim_account_id
  GROUP BY a.account_id, f.transaction_date)
