-- Current orders whose product or customer has no current row.
WITH o AS (SELECT * FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), p AS (SELECT * FROM bronze_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), c AS (SELECT * FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1)
SELECT o.order_id, o.customer_id, o.product_id, o.status,
       o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL) AS product_missing,
       o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL) AS customer_missing
FROM o
WHERE o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)
   OR o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
