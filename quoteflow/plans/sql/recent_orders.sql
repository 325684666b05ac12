WITH {valid_orders}
SELECT * FROM valid_orders
WHERE registration_time > TIMESTAMPTZ '2024-03-10 11:00:00+00'
  AND registration_time <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
