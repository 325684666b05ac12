WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}, {priced}
SELECT order_id AS id, registration_time + INTERVAL 500 MILLISECOND AS creation_date,
       consumer_id, store_id, product_id, quantity, 'created' AS state, price,
       registration_time + INTERVAL 500 MILLISECOND AS registration_time, distance
FROM priced
