WITH counts AS (SELECT product_id, count(*) AS n FROM restocks GROUP BY product_id)
SELECT p.id,
       CAST(CASE WHEN c.n >= 1 THEN least(p.stock_quantity + 20 * c.n, 2000) ELSE p.stock_quantity END
            AS INTEGER) AS stock_quantity
FROM products p LEFT JOIN counts c ON c.product_id = p.id
