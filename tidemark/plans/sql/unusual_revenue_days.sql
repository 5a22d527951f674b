WITH orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
kept AS (SELECT category, order_date::DATE AS day, total_amount FROM orders JOIN products USING (product_id) WHERE status = 'completed' AND order_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM kept),
daily AS (
    SELECT c.category, d.day, coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT DISTINCT category FROM kept) c CROSS JOIN days d LEFT JOIN kept k ON k.category IS NOT DISTINCT FROM c.category AND k.day = d.day
    GROUP BY ALL
),
usual AS (SELECT *, median(revenue::DOUBLE) OVER (PARTITION BY category, dayofweek(day)) AS usual_revenue FROM daily),
spread AS (SELECT *, median(abs(revenue::DOUBLE - usual_revenue)) OVER (PARTITION BY category, dayofweek(day)) AS spread FROM usual)
SELECT category, day, revenue, usual_revenue, (revenue::DOUBLE - usual_revenue) / spread AS deviation
FROM spread WHERE spread > 0 AND abs(revenue::DOUBLE - usual_revenue) > 5 * spread
