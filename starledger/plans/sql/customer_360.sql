-- with: star_base
SELECT c.customer_id,
       COALESCE(acc.accounts, 0) AS accounts,
       COALESCE(acc.balance_total, CAST(0 AS DECIMAL(38, 2))) AS balance_total,
       COALESCE(act.txn_count, 0) AS txn_count,
       COALESCE(act.amount_total, CAST(0 AS DECIMAL(38, 2))) AS amount_total
FROM dim_customers c
LEFT JOIN (SELECT customer_id, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(38, 2)) AS balance_total
           FROM dim_accounts GROUP BY customer_id) acc ON acc.customer_id = c.customer_id
LEFT JOIN (SELECT dim_customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_total
           FROM fact_transactions WHERE dim_customer_id IS NOT NULL GROUP BY dim_customer_id) act
       ON act.dim_customer_id = c.dim_customer_id
WHERE c.customer_id IS NOT NULL
