-- with: star_base
SELECT account_type, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(38, 2)) AS balance_total,
       count(*) FILTER (WHERE balance < 0) AS negative_accounts
FROM dim_accounts GROUP BY account_type
