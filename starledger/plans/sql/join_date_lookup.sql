-- with: star_base
SELECT t.transaction_id, t.transaction_date, d.dim_date_id
FROM int_transactions t LEFT JOIN dim_date d ON t.transaction_date = d.date
