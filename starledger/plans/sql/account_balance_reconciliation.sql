-- with: star_base
, lines AS (
  SELECT trim(account_id, ' ') AS account_id, source_file,
    CASE WHEN regexp_full_match(balance_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(balance_date, '%Y-%m-%d') AS DATE) END AS balance_date,
    CASE WHEN regexp_full_match(trim(balance, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(balance, ' ') AS DECIMAL(38, 10)) END AS balance
  FROM balance_feed WHERE starts_with(source_file, 'balances') AND ends_with(source_file, '.csv')),
stated AS (
  SELECT account_id, balance_date, balance,
    lag(balance_date) OVER w AS opening_date, lag(balance) OVER w AS opening_balance
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, balance_date ORDER BY source_file DESC, balance DESC) AS rn
        FROM lines WHERE balance_date IS NOT NULL AND balance IS NOT NULL)
  WHERE rn = 1
  WINDOW w AS (PARTITION BY account_id ORDER BY balance_date)),
checked AS (
  SELECT a.account_id, s.balance_date, s.opening_balance, s.balance, COALESCE(CAST(sum(f.amount) AS DECIMAL(38, 10)), 0) AS net_amount
  FROM stated s JOIN dim_accounts a ON s.account_id = a.account_id
  LEFT JOIN fact_transactions f ON f.dim_account_id = a.dim_account_id
    AND f.transaction_date > s.opening_date AND f.transaction_date <= s.balance_date
  WHERE s.opening_date IS NOT NULL
  GROUP BY ALL)
SELECT a.account_id, c.balance_date, CAST(c.opening_balance AS DECIMAL(38, 2)) AS opening_balance,
  CAST(c.net_amount AS DECIMAL(38, 2)) AS net_amount, CAST(c.balance AS DECIMAL(38, 2)) AS balance,
  CAST(c.balance - c.opening_balance - c.net_amount AS DECIMAL(38, 2)) AS difference,
  CASE WHEN c.balance_date IS NULL THEN 'no_statement'
       WHEN abs(c.balance - c.opening_balance - c.net_amount) > 0.01 THEN 'break' ELSE 'matched' END AS status
FROM dim_accounts a LEFT JOIN checked c ON a.account_id = c.account_id
