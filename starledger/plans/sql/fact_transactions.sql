-- with: star_base
SELECT * FROM fact_transactions
