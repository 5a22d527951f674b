-- Known customers with orders, dense-ranked by spend over all statuses; NULL spend last.
WITH o AS (SELECT * FROM bronze_orders WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), c AS (SELECT * FROM bronze_customers WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1),
s AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spent, count(*) AS order_count FROM o GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.country, s.total_spent, s.order_count,
       CAST(dense_rank() OVER (ORDER BY s.total_spent DESC NULLS LAST) AS INTEGER) AS rank
FROM s JOIN c ON s.customer_id = c.customer_id
