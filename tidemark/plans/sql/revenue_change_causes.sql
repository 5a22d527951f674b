WITH orders0 AS (
    SELECT * FROM bronze_orders WHERE ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products0 AS (
    SELECT * FROM bronze_products WHERE ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
state0 AS (
    SELECT order_id, coalesce(status = 'completed', false) AS done, p.product_id IS NOT NULL AS present, category,
           CASE WHEN status = 'completed' AND p.product_id IS NOT NULL THEN coalesce(total_amount, 0) END AS added
    FROM orders0 o LEFT JOIN products0 p USING (product_id)
),
orders1 AS (
    SELECT * FROM bronze_orders WHERE ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-14 00:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products1 AS (
    SELECT * FROM bronze_products WHERE ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-14 00:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
state1 AS (
    SELECT order_id, coalesce(status = 'completed', false) AS done, p.product_id IS NOT NULL AS present, category,
           CASE WHEN status = 'completed' AND p.product_id IS NOT NULL THEN coalesce(total_amount, 0) END AS added
    FROM orders1 o LEFT JOIN products1 p USING (product_id)
),
causes AS (
    SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'new' WHEN a.done <> b.done THEN 'status'
        WHEN a.present <> b.present OR a.category IS DISTINCT FROM b.category THEN 'category' ELSE 'amount' END AS cause
    FROM state1 a LEFT JOIN state0 b USING (order_id)
),
moves AS (
    SELECT order_id, category, sum(change) AS change FROM (
        SELECT order_id, category, added AS change FROM state1 WHERE added IS NOT NULL
        UNION ALL SELECT order_id, category, -added FROM state0 WHERE added IS NOT NULL
    ) GROUP BY order_id, category HAVING sum(change) <> 0
)
SELECT category, cause, count(*) AS order_count, sum(change) AS revenue_change
FROM moves JOIN causes USING (order_id) GROUP BY category, cause
