-- with: star_base
SELECT t.transaction_id, t.transaction_type, y.dim_transaction_type_id
FROM int_transactions t LEFT JOIN dim_transaction_type y ON t.transaction_type = y.transaction_type
