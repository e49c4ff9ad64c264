SELECT transaction_id, account_id, transaction_date, transaction_type, amount, description, source_file
FROM txn_feed
ORDER BY transaction_id ASC NULLS FIRST, source_file ASC NULLS FIRST, account_id ASC NULLS FIRST,
         transaction_date ASC NULLS FIRST, transaction_type ASC NULLS FIRST, amount ASC NULLS FIRST,
         description ASC NULLS FIRST
LIMIT 10
