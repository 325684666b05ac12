WITH {valid_orders}, {valid_budgets},
budget_groups AS (
    SELECT count(*) AS n FROM valid_budgets
    GROUP BY id, creation_date, consumer_id, store_id, product_id, quantity, state, price, registration_time
)
SELECT 'order_log' AS table_name,
       (SELECT count(*) FROM order_log) AS rows_read,
       (SELECT count(*) FROM order_log) - (SELECT count(*) FROM order_log
            WHERE order_id IS NOT NULL AND consumer_id IS NOT NULL AND store_id IS NOT NULL
              AND product_id IS NOT NULL AND quantity IS NOT NULL AND registration_time IS NOT NULL
              AND accepted IS NOT NULL) AS torn_rows,
       (SELECT count(*) FROM order_log
            WHERE order_id IS NOT NULL AND consumer_id IS NOT NULL AND store_id IS NOT NULL
              AND product_id IS NOT NULL AND quantity IS NOT NULL AND registration_time IS NOT NULL
              AND accepted IS NOT NULL) AS valid_rows,
       (SELECT count(*) FROM order_log
            WHERE order_id IS NOT NULL AND consumer_id IS NOT NULL AND store_id IS NOT NULL
              AND product_id IS NOT NULL AND quantity IS NOT NULL AND registration_time IS NOT NULL
              AND accepted IS NOT NULL) - (SELECT count(DISTINCT order_id) FROM valid_orders) AS repeated_rows
UNION ALL
SELECT 'budget_log',
       (SELECT count(*) FROM budget_log),
       (SELECT count(*) FROM budget_log) - (SELECT count(*) FROM valid_budgets),
       (SELECT count(*) FROM valid_budgets),
       CAST((SELECT sum(n - 1) FROM budget_groups) AS BIGINT)
