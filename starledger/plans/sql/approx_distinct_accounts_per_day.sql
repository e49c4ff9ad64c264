-- with: star_base
-- Exact distinct counts; the Spark query returns an estimate within a small relative error of these.
SELECT transaction_date, CAST(count(DISTINCT dim_account_id) AS DOUBLE) AS approx_accounts
FROM fact_transactions GROUP BY transaction_date
