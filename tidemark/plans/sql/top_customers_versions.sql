-- Customers ranked by spend as they stood after each run, each version rebuilt from the rows known by then.
WITH stamps AS (
  SELECT run_id, ingestion_timestamp FROM bronze_orders
  UNION ALL SELECT run_id, ingestion_timestamp FROM bronze_customers
), runs AS (
  SELECT run_id, max(ingestion_timestamp) AS run_instant FROM stamps
  WHERE run_id IS NOT NULL AND ingestion_timestamp IS NOT NULL GROUP BY run_id
), versions AS (
  SELECT 0 AS version, NULL AS run_id, NULL AS run_instant
  UNION ALL SELECT row_number() OVER (ORDER BY run_instant, run_id), run_id, run_instant FROM runs
), o AS (
  SELECT v.version, b.customer_id, b.total_amount FROM versions v
  JOIN bronze_orders b ON b.ingestion_timestamp IS NULL OR b.ingestion_timestamp <= v.run_instant
  QUALIFY row_number() OVER (PARTITION BY v.version, b.order_id ORDER BY b.ingestion_timestamp DESC NULLS LAST,
                             b.run_id DESC NULLS LAST, b.year DESC, b.month DESC, b.day DESC) = 1
), c AS (
  SELECT v.version, b.customer_id, b.first_name || ' ' || b.last_name AS full_name, b.country FROM versions v
  JOIN bronze_customers b ON b.ingestion_timestamp IS NULL OR b.ingestion_timestamp <= v.run_instant
  QUALIFY row_number() OVER (PARTITION BY v.version, b.customer_id ORDER BY b.ingestion_timestamp DESC NULLS LAST,
                             b.run_id DESC NULLS LAST, b.year DESC, b.month DESC, b.day DESC) = 1
), spend AS (
  SELECT version, customer_id, sum(total_amount) AS total_spent, count(*) AS order_count FROM o GROUP BY ALL
), ranked AS (
  SELECT version, customer_id, full_name, country, total_spent, order_count,
         dense_rank() OVER (PARTITION BY version ORDER BY total_spent DESC NULLS LAST) AS rank
  FROM spend JOIN c USING (version, customer_id)
)
SELECT r.version, v.run_id, v.run_instant, r.customer_id, r.full_name, r.country, r.total_spent, r.order_count, r.rank, p.rank AS previous_rank
FROM ranked r JOIN versions v USING (version)
LEFT JOIN ranked p ON p.customer_id = r.customer_id AND p.version = r.version - 1
