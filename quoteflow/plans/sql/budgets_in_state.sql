WITH {valid_budgets}
SELECT * FROM valid_budgets WHERE state IN ('cancelled', 'canceled')
