WITH {valid_orders}
SELECT * FROM valid_orders
