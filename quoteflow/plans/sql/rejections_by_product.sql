WITH {valid_budgets}
SELECT product_id, count(*) AS rejected_count
FROM valid_budgets WHERE state = 'rejected'
GROUP BY product_id ORDER BY rejected_count DESC, product_id
