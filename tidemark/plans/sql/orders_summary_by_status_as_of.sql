-- Orders, revenue and order share per status; the share is rounded half away from zero to 2 places.
WITH o AS (SELECT * FROM bronze_orders WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1),
g AS (SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM o GROUP BY status)
SELECT status, order_count, total_revenue,
       CAST((order_count * 20000 + sum(order_count) OVER ()) // (2 * sum(order_count) OVER ()) AS DOUBLE) / 100 AS pct_of_total
FROM g
