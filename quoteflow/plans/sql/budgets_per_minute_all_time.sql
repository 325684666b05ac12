WITH {valid_budgets}
SELECT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute, state,
       count(*) AS budget_count
FROM valid_budgets GROUP BY minute, state ORDER BY minute, state
