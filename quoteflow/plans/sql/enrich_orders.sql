WITH {valid_orders}
SELECT o.order_id, o.consumer_id, o.store_id, o.product_id, o.quantity, o.registration_time, o.accepted,
       c.neighborhood AS consumer_neighborhood, s.neighborhood AS store_neighborhood, s.weight_rate,
       p.price AS unit_price, p.weight
FROM valid_orders o
JOIN consumers c ON c.id = o.consumer_id
JOIN stores s ON s.id = o.store_id
JOIN products p ON p.id = o.product_id
