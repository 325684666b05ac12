WITH RECURSIVE {valid_budgets}, {city_graph}, {store_distances},
batches AS (SELECT DISTINCT CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM valid_budgets),
rows_with_distance AS (
    SELECT t.batch_date, b.*, d.distance
    FROM valid_budgets b
    JOIN batches t ON t.batch_date >= CAST(b.creation_date AT TIME ZONE 'UTC' AS DATE)
    JOIN consumers c ON c.id = b.consumer_id
    JOIN stores s ON s.id = b.store_id
    JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
)
SELECT batch_date, {store_measures}
FROM rows_with_distance GROUP BY batch_date, store_id
