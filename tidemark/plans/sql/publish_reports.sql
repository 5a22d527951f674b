-- Rows of each published report over the current tables.
WITH o AS (SELECT * FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), p AS (SELECT * FROM bronze_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), c AS (SELECT * FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1)
SELECT 'revenue_by_category' AS report_name, count(DISTINCT coalesce(p.category, chr(0))) AS row_count
FROM o JOIN p ON o.product_id = p.product_id WHERE o.status = 'completed'
UNION ALL SELECT 'orders_summary_by_status', count(DISTINCT coalesce(status, chr(0))) FROM o
UNION ALL SELECT 'top_customers', count(DISTINCT c.customer_id) FROM o JOIN c ON o.customer_id = c.customer_id
