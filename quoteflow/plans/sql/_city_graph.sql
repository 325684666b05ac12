vertices AS (
    SELECT DISTINCT name FROM neighborhoods WHERE name IS NOT NULL
),
raw_edges AS (
    SELECT a.name AS src, b.name AS dst
    FROM neighborhoods a JOIN neighborhoods b ON b.pos = a.pos + 1
    UNION ALL
    SELECT l.src, l.dst FROM neighborhood_links l
    WHERE l.src IN (SELECT name FROM vertices) AND l.dst IN (SELECT name FROM vertices)
),
edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM raw_edges WHERE src <> dst
),
adjacency AS (
    SELECT src AS a, dst AS b FROM edges
    UNION ALL
    SELECT dst AS a, src AS b FROM edges
)
