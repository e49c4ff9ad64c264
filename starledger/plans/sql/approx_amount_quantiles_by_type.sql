-- with: star_base
-- Exact percentiles; the Spark query returns values whose rank is within 1% of these.
SELECT y.transaction_type, count(*) AS row_count,
  CAST(quantile_disc(f.amount, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_disc(f.amount, 0.9) AS DOUBLE) AS p90,
  CAST(quantile_disc(f.amount, 0.99) AS DOUBLE) AS p99
FROM fact_transactions f LEFT JOIN dim_transaction_type y ON f.dim_transaction_type_id = y.dim_transaction_type_id
GROUP BY y.transaction_type
