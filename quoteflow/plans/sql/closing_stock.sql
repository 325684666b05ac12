WITH RECURSIVE {valid_orders}, {allocation},
per_product AS (
    SELECT product_id,
           count(*) FILTER (WHERE kind = 0) AS restock_count,
           sum(CASE WHEN kind = 1 AND in_stock THEN quantity ELSE 0 END) AS units_taken,
           arg_max(stock_after, step) AS last_stock
    FROM folded_events GROUP BY product_id
)
SELECT p.id, p.stock_quantity AS opening_stock,
       CAST(coalesce(x.restock_count, 0) AS BIGINT) AS restock_count,
       CAST(coalesce(x.units_taken, 0) AS BIGINT) AS units_taken,
       CAST(coalesce(x.last_stock, p.stock_quantity) AS INTEGER) AS closing_stock
FROM products p LEFT JOIN per_product x ON x.product_id = p.id
