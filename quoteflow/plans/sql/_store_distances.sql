store_sources AS (
    SELECT DISTINCT neighborhood AS name FROM stores
    WHERE neighborhood IN (SELECT name FROM vertices)
),
hops(src, dst, distance) AS (
    SELECT name, name, 0 FROM store_sources
    UNION
    SELECT h.src, j.b, h.distance + 1
    FROM hops h JOIN adjacency j ON j.a = h.dst
    WHERE h.distance + 1 < (SELECT count(*) FROM vertices)
),
store_distances AS (
    SELECT src, dst, CAST(min(distance) AS INTEGER) AS distance FROM hops GROUP BY src, dst
)
