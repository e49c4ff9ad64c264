-- with: star_base
SELECT transaction_date, count(*) AS row_count FROM int_transactions
WHERE transaction_date >= DATE '2024-12-01' AND transaction_date < DATE '2025-01-01'
GROUP BY transaction_date
