WITH RECURSIVE {valid_budgets}, {city_graph}, {store_distances},
rows_with_distance AS (
    SELECT b.*, d.distance
    FROM valid_budgets b
    JOIN consumers c ON c.id = b.consumer_id
    JOIN stores s ON s.id = b.store_id
    JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
)
SELECT {store_measures}
FROM rows_with_distance GROUP BY store_id
