-- Rows of each rebuilt current table: the distinct keys of its history.
SELECT 'customers' AS table_name, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS row_count FROM bronze_customers
UNION ALL SELECT 'products', count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM bronze_products
UNION ALL SELECT 'orders', count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM bronze_orders
