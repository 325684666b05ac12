WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances},
checked AS (
    SELECT o.order_id, o.consumer_id, o.store_id, o.product_id,
           c.neighborhood AS c_nb, s.neighborhood AS s_nb, p.id AS p_id,
           c.neighborhood IN (SELECT name FROM vertices) AS c_vertex,
           s.neighborhood IN (SELECT name FROM vertices) AS s_vertex,
           d.distance
    FROM valid_orders o
    LEFT JOIN consumers c ON c.id = o.consumer_id
    LEFT JOIN stores s ON s.id = o.store_id
    LEFT JOIN products p ON p.id = o.product_id
    LEFT JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
)
SELECT order_id, 'unknown_consumer' AS problem, CAST(consumer_id AS VARCHAR) AS key_value
FROM checked WHERE c_nb IS NULL
UNION ALL
SELECT order_id, 'unknown_store', CAST(store_id AS VARCHAR) FROM checked WHERE s_nb IS NULL
UNION ALL
SELECT order_id, 'unknown_product', CAST(product_id AS VARCHAR) FROM checked WHERE p_id IS NULL
UNION ALL
SELECT order_id, 'unknown_neighborhood', c_nb FROM checked WHERE c_nb IS NOT NULL AND NOT c_vertex
UNION ALL
SELECT order_id, 'unknown_neighborhood', s_nb FROM checked
WHERE s_nb IS NOT NULL AND NOT s_vertex AND s_nb IS DISTINCT FROM c_nb
UNION ALL
SELECT order_id, 'no_path', CAST(NULL AS VARCHAR) FROM checked
WHERE c_vertex AND s_vertex AND distance IS NULL
