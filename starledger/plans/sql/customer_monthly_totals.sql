-- with: star_base
SELECT c.customer_id, CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month,
       count(*) AS txn_count, CAST(sum(f.amount) AS DECIMAL(38, 2)) AS amount_total
FROM fact_transactions f JOIN dim_customers c ON f.dim_customer_id = c.dim_customer_id
WHERE c.customer_id IS NOT NULL
GROUP BY 1, 2, 3
