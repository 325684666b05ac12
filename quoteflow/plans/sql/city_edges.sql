WITH {city_graph}
SELECT src, dst FROM edges
