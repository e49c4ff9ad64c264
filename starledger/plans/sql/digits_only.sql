SELECT zip, regexp_replace(zip, '[^0-9]', '', 'g') AS zip_code
FROM (SELECT DISTINCT zip FROM customer_feed WHERE zip IS NOT NULL)
