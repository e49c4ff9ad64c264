-- with: star_base
SELECT f.transaction_date, y.transaction_type, count(*) AS txn_count,
       CAST(sum(f.amount) AS DECIMAL(38, 2)) AS amount_total
FROM fact_transactions f LEFT JOIN dim_transaction_type y ON f.dim_transaction_type_id = y.dim_transaction_type_id
GROUP BY f.transaction_date, y.transaction_type
