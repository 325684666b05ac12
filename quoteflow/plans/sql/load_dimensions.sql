SELECT 'consumers' AS table_name, count(*) AS row_count FROM consumers
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'products', count(*) FROM products
