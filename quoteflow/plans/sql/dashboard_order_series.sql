WITH {valid_orders}
SELECT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute, count(*) AS order_count
FROM valid_orders
WHERE registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
  AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
GROUP BY minute ORDER BY minute
