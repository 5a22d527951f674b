-- Rows and distinct non-NULL keys per history table and batch.
SELECT 'customers' AS table_name, run_id, ingestion_timestamp, year, month, day, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys
FROM bronze_customers GROUP BY ALL
UNION ALL
SELECT 'products', run_id, ingestion_timestamp, year, month, day, count(*), count(DISTINCT product_id)
FROM bronze_products GROUP BY ALL
UNION ALL
SELECT 'orders', run_id, ingestion_timestamp, year, month, day, count(*), count(DISTINCT order_id)
FROM bronze_orders GROUP BY ALL
