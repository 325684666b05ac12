decided AS (
    SELECT q.*, a.in_stock,
           CASE WHEN a.in_stock AND q.accepted THEN 'approved' ELSE 'rejected' END AS state,
           CASE WHEN a.in_stock AND q.accepted THEN NULL
                WHEN NOT a.in_stock THEN 'out_of_stock' ELSE 'declined' END AS reject_reason
    FROM priced q JOIN allocation a ON a.order_id = q.order_id
),
budget_rows AS (
    SELECT order_id AS id, registration_time + INTERVAL 500 MILLISECOND AS creation_date,
           consumer_id, store_id, product_id, quantity, 'created' AS state, price,
           registration_time + INTERVAL 500 MILLISECOND AS registration_time, distance,
           CAST(NULL AS VARCHAR) AS reject_reason
    FROM decided
    UNION ALL
    SELECT order_id AS id, registration_time + INTERVAL 500 MILLISECOND AS creation_date,
           consumer_id, store_id, product_id, quantity, state, price,
           registration_time + INTERVAL 1500 MILLISECOND AS registration_time, distance, reject_reason
    FROM decided
)
