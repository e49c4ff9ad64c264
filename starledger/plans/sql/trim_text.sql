SELECT trim(customer_id, ' ') AS customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(city, ' ') AS city, trim(state, ' ') AS state, source_file
FROM customer_feed
