SELECT * FROM customer_feed AS c
WHERE starts_with(source_file, 'customers') AND ends_with(source_file, '.csv')
  AND (customer_id IS NULL OR EXISTS (
    SELECT 1 FROM account_feed AS a
    WHERE starts_with(a.source_file, 'accounts') AND ends_with(a.source_file, '.csv')
      AND trim(a.customer_id, ' ') = trim(c.customer_id, ' ')))
