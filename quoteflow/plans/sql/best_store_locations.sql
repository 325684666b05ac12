WITH RECURSIVE {valid_orders}, {city_graph},
hops(src, dst, distance) AS (
    SELECT name, name, 0 FROM vertices
    UNION
    SELECT h.src, j.b, h.distance + 1
    FROM hops h JOIN adjacency j ON j.a = h.dst
    WHERE h.distance + 1 < (SELECT count(*) FROM vertices)
),
store_distances AS (
    SELECT src, dst, CAST(min(distance) AS INTEGER) AS distance FROM hops GROUP BY src, dst
),
demand AS (
    SELECT o.store_id, s.neighborhood, s.weight_rate, c.neighborhood AS dst, sum(p.weight * o.quantity) AS load
    FROM valid_orders o
    JOIN consumers c ON c.id = o.consumer_id
    JOIN stores s ON s.id = o.store_id
    JOIN products p ON p.id = o.product_id
    GROUP BY ALL
),
places AS (SELECT store_id, count(*) AS places FROM demand GROUP BY store_id),
costs AS (
    SELECT m.store_id, m.neighborhood, d.src,
           CAST(CAST(sum(m.load * d.distance) AS DECIMAL(28,3)) * m.weight_rate AS DECIMAL(38,12)) AS shipping
    FROM demand m JOIN store_distances d ON d.dst = m.dst JOIN places USING (store_id)
    GROUP BY m.store_id, m.neighborhood, m.weight_rate, d.src, places
    HAVING count(*) = places
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY shipping, src <> neighborhood, src) AS place FROM costs
)
SELECT r.store_id, r.neighborhood, own.shipping, r.src AS best_neighborhood, r.shipping AS best_shipping
FROM ranked r JOIN costs own ON own.store_id = r.store_id AND own.src = own.neighborhood
WHERE r.place = 1
