WITH {valid_budgets}
SELECT store_id, registration_time,
       (epoch_us(registration_time)
        - epoch_us(lag(registration_time) OVER (PARTITION BY store_id ORDER BY registration_time)))
       / 1000000.0 AS gap_seconds
FROM valid_budgets
