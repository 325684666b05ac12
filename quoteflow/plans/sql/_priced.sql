quotes AS (
    SELECT o.order_id, o.consumer_id, o.store_id, o.product_id, o.quantity, o.registration_time,
           o.accepted, d.distance,
           CAST(p.price * o.quantity AS DECIMAL(18,2)) AS base_price,
           CAST(p.weight * s.weight_rate
                * CAST(CAST(o.quantity AS BIGINT) * d.distance AS DECIMAL(19,0)) AS DECIMAL(38,12))
               AS shipping_price
    FROM valid_orders o
    JOIN consumers c ON c.id = o.consumer_id
    JOIN stores s ON s.id = o.store_id
    JOIN products p ON p.id = o.product_id
    JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
),
priced AS (
    SELECT *,
           CAST(round(CAST(base_price AS DECIMAL(20,2)) + CAST(shipping_price AS DECIMAL(28,12)), 2)
                AS DECIMAL(18,2)) AS price
    FROM quotes
)
