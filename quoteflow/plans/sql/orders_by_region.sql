WITH {valid_orders}
SELECT c.neighborhood AS region, count(*) AS order_count
FROM valid_orders o JOIN consumers c ON c.id = o.consumer_id
GROUP BY region ORDER BY order_count DESC, region
