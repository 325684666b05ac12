valid_budgets AS (
    SELECT id, creation_date, consumer_id, store_id, product_id, quantity, state, price, registration_time
    FROM budget_log
    WHERE id IS NOT NULL AND creation_date IS NOT NULL AND consumer_id IS NOT NULL
      AND store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND state IS NOT NULL AND price IS NOT NULL AND registration_time IS NOT NULL
)
