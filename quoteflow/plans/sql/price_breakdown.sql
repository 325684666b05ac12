WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}, {priced}
SELECT order_id, distance, base_price, shipping_price, price FROM priced
