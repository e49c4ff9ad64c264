-- with: star_base
SELECT transaction_id, account_id, transaction_date, transaction_type, amount, description, source_file
FROM txn_surv
