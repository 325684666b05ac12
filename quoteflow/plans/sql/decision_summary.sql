WITH RECURSIVE {valid_orders}, {city_graph}, {store_distances}, {priced}, {allocation}, {decided}
SELECT state, reject_reason, count(*) AS quote_count, CAST(sum(price) AS DECIMAL(28,2)) AS total_price
FROM decided GROUP BY state, reject_reason
