stock_events AS (
    SELECT product_id, 1 AS kind, order_id, registration_time, quantity FROM valid_orders
    UNION ALL
    SELECT product_id, 0 AS kind, NULL AS order_id, registration_time, NULL AS quantity
    FROM restocks WHERE product_id IN (SELECT id FROM products)
),
ranked_events AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY registration_time, kind, order_id) AS step
    FROM stock_events
),
fold(product_id, step, stock, in_stock) AS (
    SELECT id, CAST(0 AS BIGINT), stock_quantity, NULL::BOOLEAN FROM products
    UNION ALL
    SELECT e.product_id, e.step,
           CASE WHEN e.kind = 0 THEN least(f.stock + 20, 2000)
                WHEN f.stock >= e.quantity THEN f.stock - e.quantity
                ELSE f.stock END,
           e.kind = 0 OR f.stock >= e.quantity
    FROM fold f JOIN ranked_events e ON e.product_id = f.product_id AND e.step = f.step + 1
),
folded_events AS (
    SELECT e.product_id, e.kind, e.order_id, e.registration_time, e.quantity, f.in_stock,
           CAST(f.stock AS INTEGER) AS stock_after, e.step
    FROM fold f JOIN ranked_events e ON e.product_id = f.product_id AND e.step = f.step
),
allocation AS (
    SELECT order_id, product_id, registration_time, quantity, in_stock, stock_after
    FROM folded_events WHERE kind = 1
)
