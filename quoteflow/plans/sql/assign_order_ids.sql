WITH {valid_orders}
SELECT order_id, row_number() OVER (
    ORDER BY registration_time, consumer_id, store_id, product_id, quantity, accepted, order_id) AS seq
FROM valid_orders
