-- HMAC-SHA256 under the sample key `test_salt`: the hex literals are its outer and inner pads.
SELECT customer_id,
  sha256(unhex('28392f28032f3d30285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
    || unhex(sha256(unhex('425345426945575a4236363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636')
    || encode(first_name)))) AS first_name,
  sha256(unhex('28392f28032f3d30285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
    || unhex(sha256(unhex('425345426945575a4236363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636')
    || encode(last_name)))) AS last_name,
  source_file
FROM customer_feed
