WITH RECURSIVE {valid_orders}, {allocation},
refused AS (
    SELECT a.product_id, EXISTS (
        SELECT 1 FROM folded_events r
        WHERE r.kind = 0 AND r.product_id = a.product_id AND r.stock_after >= a.quantity
          AND r.registration_time > a.registration_time
          AND r.registration_time <= a.registration_time + INTERVAL 1 HOUR) AS covered
    FROM allocation a WHERE NOT a.in_stock
)
SELECT product_id, count(*) AS refused_orders, count(*) FILTER (WHERE covered) AS covered_orders
FROM refused GROUP BY product_id
