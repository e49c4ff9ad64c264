SELECT * FROM account_feed
WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND opening_date IS NOT NULL AND balance IS NOT NULL
