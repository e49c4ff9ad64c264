SELECT customer_id,
  CASE WHEN length(address) <= 4 THEN repeat('*', length(address))
       ELSE left(address, 2) || repeat('*', length(address) - 4) || right(address, 2) END AS address,
  source_file
FROM customer_feed
