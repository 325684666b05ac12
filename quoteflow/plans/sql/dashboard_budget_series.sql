WITH {valid_budgets}
SELECT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute,
       count(*) FILTER (WHERE state = 'created') AS created,
       count(*) FILTER (WHERE state = 'approved') AS approved,
       count(*) FILTER (WHERE state = 'rejected') AS rejected,
       count(*) FILTER (WHERE state = 'pending') AS pending,
       count(*) FILTER (WHERE state IN ('canceled', 'cancelled')) AS canceled
FROM valid_budgets
WHERE registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
  AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
GROUP BY minute ORDER BY minute
