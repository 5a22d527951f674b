WITH orders AS (
    SELECT * FROM bronze_orders 
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products AS (
    SELECT order_id, category, price FROM orders o JOIN (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp NULLS FIRST, run_id NULLS FIRST, year, month, day) AS place FROM (SELECT DISTINCT * FROM bronze_products)
    ) h ON o.product_id = h.product_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        CASE WHEN h.ingestion_timestamp IS NULL AND order_date IS NOT NULL OR h.ingestion_timestamp <= order_date THEN place ELSE -place END DESC) = 1
),
customers AS (
    SELECT order_id, country FROM orders o JOIN (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp NULLS FIRST, run_id NULLS FIRST, year, month, day) AS place FROM (SELECT DISTINCT * FROM bronze_customers)
    ) h ON o.customer_id = h.customer_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        CASE WHEN h.ingestion_timestamp IS NULL AND order_date IS NOT NULL OR h.ingestion_timestamp <= order_date THEN place ELSE -place END DESC) = 1
)
SELECT o.order_id, customer_id, product_id, quantity, total_amount, status, order_date, category, price, country
FROM orders o LEFT JOIN products USING (order_id) LEFT JOIN customers USING (order_id)
