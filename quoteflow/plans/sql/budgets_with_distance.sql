WITH RECURSIVE {valid_budgets}, {city_graph}, {store_distances}
SELECT b.id, b.creation_date, b.consumer_id, b.store_id, b.product_id, b.quantity, b.state, b.price,
       b.registration_time, d.distance
FROM valid_budgets b
JOIN consumers c ON c.id = b.consumer_id
JOIN stores s ON s.id = b.store_id
JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
