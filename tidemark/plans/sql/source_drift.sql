WITH customers_before AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, country FROM bronze_customers WHERE ingestion_timestamp IS NOT DISTINCT FROM (SELECT max(ingestion_timestamp) FROM bronze_customers)
),
customers_now AS (SELECT customer_id, first_name, last_name, email, country FROM shop_customers),
products_before AS (
    SELECT DISTINCT product_id, name, category, price FROM bronze_products WHERE ingestion_timestamp IS NOT DISTINCT FROM (SELECT max(ingestion_timestamp) FROM bronze_products)
),
products_now AS (SELECT product_id, name, category, price FROM shop_products),
orders_before AS (
    SELECT DISTINCT order_id, customer_id, product_id, quantity, total_amount, status, order_date FROM bronze_orders WHERE ingestion_timestamp IS NOT DISTINCT FROM (SELECT max(ingestion_timestamp) FROM bronze_orders)
),
orders_now AS (SELECT order_id, customer_id, product_id, quantity, total_amount, status, order_date FROM shop_orders)
SELECT 'customers' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM customers_before) AS rows_before, (SELECT count(*) FROM customers_now) AS rows_now,
       (SELECT count(*) FROM customers_before WHERE customer_id IS NULL) AS nulls_before, (SELECT count(*) FROM customers_now WHERE customer_id IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT customer_id FROM customers_now WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers_before)) AS new_values,
       (SELECT count(*) FROM (SELECT customer_id FROM customers_before WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers_now)) AS lost_values
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, (SELECT count(*) FROM customers_before) AS rows_before, (SELECT count(*) FROM customers_now) AS rows_now,
       (SELECT count(*) FROM customers_before WHERE first_name IS NULL) AS nulls_before, (SELECT count(*) FROM customers_now WHERE first_name IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT first_name FROM customers_now WHERE first_name IS NOT NULL EXCEPT SELECT first_name FROM customers_before)) AS new_values,
       (SELECT count(*) FROM (SELECT first_name FROM customers_before WHERE first_name IS NOT NULL EXCEPT SELECT first_name FROM customers_now)) AS lost_values
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, (SELECT count(*) FROM customers_before) AS rows_before, (SELECT count(*) FROM customers_now) AS rows_now,
       (SELECT count(*) FROM customers_before WHERE last_name IS NULL) AS nulls_before, (SELECT count(*) FROM customers_now WHERE last_name IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT last_name FROM customers_now WHERE last_name IS NOT NULL EXCEPT SELECT last_name FROM customers_before)) AS new_values,
       (SELECT count(*) FROM (SELECT last_name FROM customers_before WHERE last_name IS NOT NULL EXCEPT SELECT last_name FROM customers_now)) AS lost_values
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, (SELECT count(*) FROM customers_before) AS rows_before, (SELECT count(*) FROM customers_now) AS rows_now,
       (SELECT count(*) FROM customers_before WHERE email IS NULL) AS nulls_before, (SELECT count(*) FROM customers_now WHERE email IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT email FROM customers_now WHERE email IS NOT NULL EXCEPT SELECT email FROM customers_before)) AS new_values,
       (SELECT count(*) FROM (SELECT email FROM customers_before WHERE email IS NOT NULL EXCEPT SELECT email FROM customers_now)) AS lost_values
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, (SELECT count(*) FROM customers_before) AS rows_before, (SELECT count(*) FROM customers_now) AS rows_now,
       (SELECT count(*) FROM customers_before WHERE country IS NULL) AS nulls_before, (SELECT count(*) FROM customers_now WHERE country IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT country FROM customers_now WHERE country IS NOT NULL EXCEPT SELECT country FROM customers_before)) AS new_values,
       (SELECT count(*) FROM (SELECT country FROM customers_before WHERE country IS NOT NULL EXCEPT SELECT country FROM customers_now)) AS lost_values
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM products_before) AS rows_before, (SELECT count(*) FROM products_now) AS rows_now,
       (SELECT count(*) FROM products_before WHERE product_id IS NULL) AS nulls_before, (SELECT count(*) FROM products_now WHERE product_id IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT product_id FROM products_now WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products_before)) AS new_values,
       (SELECT count(*) FROM (SELECT product_id FROM products_before WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products_now)) AS lost_values
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, (SELECT count(*) FROM products_before) AS rows_before, (SELECT count(*) FROM products_now) AS rows_now,
       (SELECT count(*) FROM products_before WHERE name IS NULL) AS nulls_before, (SELECT count(*) FROM products_now WHERE name IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT name FROM products_now WHERE name IS NOT NULL EXCEPT SELECT name FROM products_before)) AS new_values,
       (SELECT count(*) FROM (SELECT name FROM products_before WHERE name IS NOT NULL EXCEPT SELECT name FROM products_now)) AS lost_values
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, (SELECT count(*) FROM products_before) AS rows_before, (SELECT count(*) FROM products_now) AS rows_now,
       (SELECT count(*) FROM products_before WHERE category IS NULL) AS nulls_before, (SELECT count(*) FROM products_now WHERE category IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT category FROM products_now WHERE category IS NOT NULL EXCEPT SELECT category FROM products_before)) AS new_values,
       (SELECT count(*) FROM (SELECT category FROM products_before WHERE category IS NOT NULL EXCEPT SELECT category FROM products_now)) AS lost_values
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, (SELECT count(*) FROM products_before) AS rows_before, (SELECT count(*) FROM products_now) AS rows_now,
       (SELECT count(*) FROM products_before WHERE price IS NULL) AS nulls_before, (SELECT count(*) FROM products_now WHERE price IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT price FROM products_now WHERE price IS NOT NULL EXCEPT SELECT price FROM products_before)) AS new_values,
       (SELECT count(*) FROM (SELECT price FROM products_before WHERE price IS NOT NULL EXCEPT SELECT price FROM products_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE order_id IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE order_id IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT order_id FROM orders_now WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT order_id FROM orders_before WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE customer_id IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE customer_id IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT customer_id FROM orders_now WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT customer_id FROM orders_before WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE product_id IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE product_id IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT product_id FROM orders_now WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT product_id FROM orders_before WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'quantity' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE quantity IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE quantity IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT quantity FROM orders_now WHERE quantity IS NOT NULL EXCEPT SELECT quantity FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT quantity FROM orders_before WHERE quantity IS NOT NULL EXCEPT SELECT quantity FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'total_amount' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE total_amount IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE total_amount IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT total_amount FROM orders_now WHERE total_amount IS NOT NULL EXCEPT SELECT total_amount FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT total_amount FROM orders_before WHERE total_amount IS NOT NULL EXCEPT SELECT total_amount FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'status' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE status IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE status IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT status FROM orders_now WHERE status IS NOT NULL EXCEPT SELECT status FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT status FROM orders_before WHERE status IS NOT NULL EXCEPT SELECT status FROM orders_now)) AS lost_values
UNION ALL
SELECT 'orders' AS table_name, 'order_date' AS column_name, (SELECT count(*) FROM orders_before) AS rows_before, (SELECT count(*) FROM orders_now) AS rows_now,
       (SELECT count(*) FROM orders_before WHERE order_date IS NULL) AS nulls_before, (SELECT count(*) FROM orders_now WHERE order_date IS NULL) AS nulls_now,
       (SELECT count(*) FROM (SELECT order_date FROM orders_now WHERE order_date IS NOT NULL EXCEPT SELECT order_date FROM orders_before)) AS new_values,
       (SELECT count(*) FROM (SELECT order_date FROM orders_before WHERE order_date IS NOT NULL EXCEPT SELECT order_date FROM orders_now)) AS lost_values
