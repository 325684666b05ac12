WITH {valid_orders}
SELECT c.neighborhood AS region, count(*) AS order_count
FROM valid_orders o JOIN consumers c ON c.id = o.consumer_id
WHERE o.registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
  AND o.registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
GROUP BY region ORDER BY order_count DESC, region LIMIT 5
