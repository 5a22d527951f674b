-- Status summary after each order batch, by brute force: the current orders as of every version.
WITH b AS (SELECT run_id, ingestion_timestamp,
                  row_number() OVER (ORDER BY ingestion_timestamp NULLS FIRST, run_id NULLS FIRST) - 1 AS version
           FROM (SELECT DISTINCT run_id, ingestion_timestamp FROM bronze_orders)),
h AS (SELECT o.*, b.version FROM bronze_orders o JOIN b
        ON o.run_id IS NOT DISTINCT FROM b.run_id AND o.ingestion_timestamp IS NOT DISTINCT FROM b.ingestion_timestamp),
cur AS (SELECT v.version AS v, h.* EXCLUDE (version) FROM b v JOIN h ON h.version <= v.version
        QUALIFY row_number() OVER (PARTITION BY v.version, h.order_id ORDER BY h.ingestion_timestamp DESC NULLS LAST, h.run_id DESC NULLS LAST, h.year DESC, h.month DESC, h.day DESC) = 1),
g AS (SELECT v, status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM cur GROUP BY v, status)
SELECT CAST(g.v AS INTEGER) AS version, b.run_id, b.ingestion_timestamp, g.status, g.order_count, g.total_revenue,
       CAST((g.order_count * 20000 + sum(g.order_count) OVER (PARTITION BY g.v)) // (2 * sum(g.order_count) OVER (PARTITION BY g.v)) AS DOUBLE) / 100 AS pct_of_total
FROM g JOIN b ON g.v = b.version
