-- with: star_base
SELECT CAST(CASE grouping(year, month, transaction_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       year, month, transaction_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_total
FROM (
  SELECT CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month,
         y.transaction_type, f.amount
  FROM fact_transactions f LEFT JOIN dim_transaction_type y ON f.dim_transaction_type_id = y.dim_transaction_type_id)
GROUP BY ROLLUP (year, month, transaction_type)
