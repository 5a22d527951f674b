WITH orders AS (
    SELECT * FROM bronze_orders 
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
spelled AS (SELECT *, replace(lower(trim(status, E' \t\r\n')), 'canceled', 'cancelled') AS spelling FROM orders),
cleaned AS (SELECT *, CASE WHEN spelling IN ('completed', 'pending', 'cancelled', 'refunded') THEN spelling END AS clean FROM spelled)
SELECT order_id, clean AS status, list_filter([
    CASE WHEN clean IS NULL THEN 'status' END,
    CASE WHEN total_amount IS NULL THEN 'amount' END,
    CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM bronze_products WHERE product_id IS NOT NULL) THEN 'product' END,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL) THEN 'customer' END
], lambda x: x IS NOT NULL) AS reasons
FROM cleaned
