WITH RECURSIVE {valid_orders}, {valid_budgets}, {city_graph}, {store_distances},
ordered AS (
    SELECT c.neighborhood AS region, count(*) AS order_count
    FROM valid_orders o JOIN consumers c ON c.id = o.consumer_id GROUP BY region
),
quoted AS (
    SELECT c.neighborhood AS region, count(*) AS budget_count,
           count(*) FILTER (WHERE b.state = 'approved') AS approved_budgets,
           sum(b.price) FILTER (WHERE b.state = 'approved') AS total_revenue, avg(d.distance) AS avg_distance
    FROM valid_budgets b
    JOIN consumers c ON c.id = b.consumer_id
    JOIN stores s ON s.id = b.store_id
    JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
    GROUP BY region
)
SELECT coalesce(o.region, q.region) AS region, coalesce(o.order_count, 0) AS order_count,
       coalesce(q.budget_count, 0) AS budget_count, coalesce(q.approved_budgets, 0) AS approved_budgets,
       CAST(coalesce(q.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue, q.avg_distance
FROM ordered o FULL JOIN quoted q ON q.region = o.region
