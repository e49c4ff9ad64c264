-- of transactions files landed before October: star_base
SELECT transaction_id, transaction_date AS stored_date
FROM fact_transactions
WHERE transaction_id IN (
  SELECT transaction_id FROM txn_feed
  WHERE starts_with(source_file, 'transactions') AND ends_with(source_file, '.csv')
    AND source_file NOT IN (SELECT source_file FROM txn_src))
