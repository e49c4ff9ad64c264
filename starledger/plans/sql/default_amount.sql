SELECT raw_amount,
  COALESCE(CASE WHEN regexp_full_match(trim(raw_amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(raw_amount, ' ') AS DECIMAL(38, 22)) END, CAST(0 AS DECIMAL(38, 22))) AS amount
FROM (SELECT DISTINCT amount AS raw_amount FROM txn_feed)
