WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}
SELECT o.order_id, c.neighborhood AS consumer_neighborhood, s.neighborhood AS store_neighborhood, d.distance
FROM valid_orders o
JOIN consumers c ON c.id = o.consumer_id
JOIN stores s ON s.id = o.store_id
JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
