WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}, {priced}
SELECT order_id, consumer_id, store_id, product_id, quantity, registration_time, distance, price
FROM priced
