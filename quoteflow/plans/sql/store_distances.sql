WITH RECURSIVE {city_graph}, {store_distances}
SELECT src, dst, distance FROM store_distances
