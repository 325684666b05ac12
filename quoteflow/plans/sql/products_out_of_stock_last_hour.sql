WITH {valid_budgets}
SELECT product_id, count(*) AS out_of_stock_count
FROM valid_budgets
WHERE state = 'rejected'
  AND registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
  AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
GROUP BY product_id ORDER BY out_of_stock_count DESC, product_id LIMIT 10
