WITH customers AS (
    SELECT * FROM bronze_customers 
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products AS (
    SELECT * FROM bronze_products 
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
orders AS (
    SELECT * FROM bronze_orders 
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
)
SELECT 'customers' AS table_name, coalesce(s.customer_id, h.customer_id) AS row_key,
       CASE WHEN h.customer_id IS NULL THEN 'missing' WHEN s.customer_id IS NULL THEN 'deleted' ELSE 'changed' END AS difference,
       CASE WHEN s.customer_id IS NULL OR h.customer_id IS NULL THEN [] ELSE list_filter([CASE WHEN s.first_name IS DISTINCT FROM h.first_name THEN 'first_name' END, CASE WHEN s.last_name IS DISTINCT FROM h.last_name THEN 'last_name' END, CASE WHEN s.email IS DISTINCT FROM h.email THEN 'email' END, CASE WHEN s.country IS DISTINCT FROM h.country THEN 'country' END], lambda x: x IS NOT NULL) END AS changed_columns,
       h.ingestion_timestamp
FROM shop_customers s FULL JOIN customers h ON s.customer_id = h.customer_id
WHERE s.customer_id IS NULL OR h.customer_id IS NULL OR (s.first_name, s.last_name, s.email, s.country) IS DISTINCT FROM (h.first_name, h.last_name, h.email, h.country)
UNION ALL
SELECT 'products' AS table_name, coalesce(s.product_id, h.product_id) AS row_key,
       CASE WHEN h.product_id IS NULL THEN 'missing' WHEN s.product_id IS NULL THEN 'deleted' ELSE 'changed' END AS difference,
       CASE WHEN s.product_id IS NULL OR h.product_id IS NULL THEN [] ELSE list_filter([CASE WHEN s.name IS DISTINCT FROM h.name THEN 'name' END, CASE WHEN s.category IS DISTINCT FROM h.category THEN 'category' END, CASE WHEN s.price IS DISTINCT FROM h.price THEN 'price' END], lambda x: x IS NOT NULL) END AS changed_columns,
       h.ingestion_timestamp
FROM shop_products s FULL JOIN products h ON s.product_id = h.product_id
WHERE s.product_id IS NULL OR h.product_id IS NULL OR (s.name, s.category, s.price) IS DISTINCT FROM (h.name, h.category, h.price)
UNION ALL
SELECT 'orders' AS table_name, coalesce(s.order_id, h.order_id) AS row_key,
       CASE WHEN h.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'deleted' ELSE 'changed' END AS difference,
       CASE WHEN s.order_id IS NULL OR h.order_id IS NULL THEN [] ELSE list_filter([CASE WHEN s.customer_id IS DISTINCT FROM h.customer_id THEN 'customer_id' END, CASE WHEN s.product_id IS DISTINCT FROM h.product_id THEN 'product_id' END, CASE WHEN s.quantity IS DISTINCT FROM h.quantity THEN 'quantity' END, CASE WHEN s.total_amount IS DISTINCT FROM h.total_amount THEN 'total_amount' END, CASE WHEN s.status IS DISTINCT FROM h.status THEN 'status' END, CASE WHEN s.order_date IS DISTINCT FROM h.order_date THEN 'order_date' END], lambda x: x IS NOT NULL) END AS changed_columns,
       h.ingestion_timestamp
FROM shop_orders s FULL JOIN orders h ON s.order_id = h.order_id
WHERE s.order_id IS NULL OR h.order_id IS NULL OR (s.customer_id, s.product_id, s.quantity, s.total_amount, s.status, s.order_date) IS DISTINCT FROM (h.customer_id, h.product_id, h.quantity, h.total_amount, h.status, h.order_date)
