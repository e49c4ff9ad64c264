SELECT account_id, account_type, lower(trim(account_type, ' ')) AS account_type_norm, source_file
FROM account_feed
WHERE lower(trim(account_type, ' ')) IN ('savings', 'checking', 'loan', 'investment')
