-- Completed-order revenue per category; the mean is rounded half away from zero to 6 places.
WITH o AS (SELECT * FROM bronze_orders WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1), p AS (SELECT * FROM bronze_products WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1),
j AS (SELECT p.category, o.total_amount FROM o JOIN p ON o.product_id = p.product_id WHERE o.status = 'completed'),
g AS (SELECT category, sum(total_amount) AS s, count(*) AS n, count(total_amount) AS k FROM j GROUP BY category)
SELECT category, CAST(s AS DECIMAL(22,2)) AS total_revenue, n AS order_count,
       CASE WHEN k > 0 THEN CAST(sign(s) * ((abs(CAST(s * 100 AS HUGEINT)) * 20000 + k) // (2 * k)) / 1000000 AS DECIMAL(16,6)) END AS avg_order_value
FROM g
