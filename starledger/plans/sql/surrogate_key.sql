SELECT transaction_id, sha256(transaction_id) AS sk FROM (SELECT DISTINCT transaction_id FROM txn_feed)
