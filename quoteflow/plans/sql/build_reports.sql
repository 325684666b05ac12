WITH RECURSIVE {valid_orders}, {valid_budgets}, {city_graph}, {store_distances},
recent_orders AS (
    SELECT * FROM valid_orders
    WHERE registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
      AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
),
recent_budgets AS (
    SELECT * FROM valid_budgets
    WHERE registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
      AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
),
budget_stores AS (
    SELECT DISTINCT b.store_id
    FROM valid_budgets b
    JOIN consumers c ON c.id = b.consumer_id
    JOIN stores s ON s.id = b.store_id
    JOIN store_distances d ON d.src = s.neighborhood AND d.dst = c.neighborhood
),
rejected_products AS (SELECT DISTINCT product_id FROM recent_budgets WHERE state = 'rejected'),
regions AS (
    SELECT DISTINCT c.neighborhood FROM recent_orders o JOIN consumers c ON c.id = o.consumer_id
)
SELECT 'orders_per_minute_last_hour' AS report_name,
       (SELECT count(DISTINCT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'))
        FROM recent_orders) AS row_count
UNION ALL
SELECT 'budgets_per_minute_last_hour',
       (SELECT count(*) FROM (SELECT DISTINCT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), state
                              FROM recent_budgets))
UNION ALL SELECT 'store_info', (SELECT count(*) FROM budget_stores)
UNION ALL SELECT 'products_out_of_stock_last_hour', (SELECT least(count(*), 10) FROM rejected_products)
UNION ALL SELECT 'regions_most_orders_last_hour', (SELECT least(count(*), 5) FROM regions)
