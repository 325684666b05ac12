WITH {valid_orders},
changes AS (
    SELECT product_id, registration_time, 1 AS kind, order_id, CAST(quantity AS BIGINT) AS units FROM valid_orders
    UNION ALL
    SELECT product_id, registration_time, 0, NULL, -20 FROM restocks
),
-- Working backwards, the stock needed before an event follows from the stock needed after it.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY registration_time DESC, kind DESC, order_id DESC) AS back
    FROM changes
),
per_product AS (
    SELECT product_id, list(units ORDER BY back) AS units FROM numbered GROUP BY product_id
)
SELECT p.id, p.stock_quantity AS opening_stock,
       CASE WHEN n.units IS NULL THEN 0
            ELSE nullif(list_reduce(list_prepend(CAST(0 AS BIGINT), n.units), lambda need, change:
                CASE WHEN need < 0 OR (change < 0 AND need > 2000) THEN -1 ELSE greatest(need + change, 0) END), -1)
       END AS needed_stock
FROM products p LEFT JOIN per_product n ON n.product_id = p.id
