valid_orders AS (
    SELECT DISTINCT order_id, consumer_id, store_id, product_id, quantity, registration_time, accepted
    FROM order_log
    WHERE order_id IS NOT NULL AND consumer_id IS NOT NULL AND store_id IS NOT NULL
      AND product_id IS NOT NULL AND quantity IS NOT NULL AND registration_time IS NOT NULL
      AND accepted IS NOT NULL
)
