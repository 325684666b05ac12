WITH RECURSIVE {valid_orders}, {allocation}
SELECT product_id, count(*) AS out_of_stock_count
FROM allocation WHERE NOT in_stock
GROUP BY product_id ORDER BY out_of_stock_count DESC, product_id LIMIT 10
