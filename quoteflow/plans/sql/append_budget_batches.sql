WITH {valid_budgets}
SELECT * FROM valid_budgets
