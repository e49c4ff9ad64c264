-- with: star_base
SELECT * FROM dim_transaction_type
