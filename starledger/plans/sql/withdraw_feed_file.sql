-- without the last transactions file: star_base
SELECT * FROM fact_transactions
