WITH {valid_budgets},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, creation_date, consumer_id, store_id, product_id, quantity, price
        ORDER BY registration_time DESC, state = 'created', state) AS place
    FROM valid_budgets
)
SELECT id, creation_date, consumer_id, store_id, product_id, quantity, state, price, registration_time
FROM ranked WHERE place = 1
