-- with: star_base
SELECT * FROM int_customers
