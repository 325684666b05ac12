WITH {valid_budgets}
SELECT product_id, count(*) AS out_of_stock_count
FROM valid_budgets WHERE state = 'rejected'
GROUP BY product_id ORDER BY out_of_stock_count DESC, product_id LIMIT 10
