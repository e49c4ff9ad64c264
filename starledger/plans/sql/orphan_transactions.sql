-- with: star_base
SELECT f.transaction_id, t.account_id,
  CASE WHEN t.account_id IS NULL THEN 'null_account_id'
       WHEN trim(t.account_id, ' ') IN (SELECT account_id FROM dim_accounts) THEN 'padded_account_id'
       WHEN trim(t.account_id, ' ') IN (SELECT trim(account_id, ' ') FROM account_feed
                                        WHERE starts_with(source_file, 'accounts') AND ends_with(source_file, '.csv')
                                          AND account_id IS NOT NULL) THEN 'invalid_account'
       ELSE 'unknown_account' END AS reason
FROM fact_transactions f JOIN int_transactions t ON f.transaction_id IS NOT DISTINCT FROM t.transaction_id
WHERE f.dim_account_id IS NULL
