WITH {valid_orders}
SELECT strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute, count(*) AS order_count
FROM valid_orders GROUP BY minute ORDER BY minute
