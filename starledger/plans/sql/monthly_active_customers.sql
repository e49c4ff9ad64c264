-- with: star_base
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(DISTINCT dim_customer_id) AS active_customers, count(*) AS txn_count
FROM fact_transactions GROUP BY 1, 2
