-- Status changes between consecutive snapshots of each order, counted per (from, to).
WITH b AS (SELECT run_id, ingestion_timestamp,
                  row_number() OVER (ORDER BY ingestion_timestamp NULLS FIRST, run_id NULLS FIRST) AS version
           FROM (SELECT DISTINCT run_id, ingestion_timestamp FROM bronze_orders)),
snap AS (SELECT o.order_id, o.status, b.version FROM bronze_orders o JOIN b
           ON o.run_id IS NOT DISTINCT FROM b.run_id AND o.ingestion_timestamp IS NOT DISTINCT FROM b.ingestion_timestamp
         QUALIFY row_number() OVER (PARTITION BY o.order_id, b.version ORDER BY o.year DESC, o.month DESC, o.day DESC) = 1),
moves AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY version) AS from_status, status AS to_status,
                 row_number() OVER (PARTITION BY order_id ORDER BY version) AS n FROM snap)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count
FROM moves WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
