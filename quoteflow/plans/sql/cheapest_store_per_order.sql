WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}, {priced},
offers AS (
    SELECT d.dst, s.id AS store_id, s.weight_rate, d.distance,
           row_number() OVER (PARTITION BY d.dst ORDER BY s.weight_rate * d.distance, s.id) AS place
    FROM stores s JOIN store_distances d ON d.src = s.neighborhood
),
best AS (
    SELECT q.order_id, q.store_id, q.price, f.store_id AS best_store_id,
           CAST(round(CAST(q.base_price AS DECIMAL(20,2)) + CAST(CAST(p.weight * f.weight_rate
                * CAST(CAST(q.quantity AS BIGINT) * f.distance AS DECIMAL(19,0)) AS DECIMAL(38,12)) AS DECIMAL(28,12)), 2)
                AS DECIMAL(18,2)) AS best_price
    FROM priced q
    JOIN consumers c ON c.id = q.consumer_id
    JOIN products p ON p.id = q.product_id
    JOIN offers f ON f.dst = c.neighborhood AND f.place = 1
)
SELECT *, CAST(price - best_price AS DECIMAL(18,2)) AS saving FROM best
