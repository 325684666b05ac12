WITH {valid_orders}
SELECT o.order_id, o.consumer_id, o.registration_time, c.neighborhood AS region
FROM valid_orders o JOIN consumers c ON c.id = o.consumer_id
