WITH RECURSIVE {valid_orders}, {allocation}
SELECT order_id, product_id, registration_time, quantity, in_stock, stock_after FROM allocation
