-- with: star_base
SELECT * FROM dim_customers
