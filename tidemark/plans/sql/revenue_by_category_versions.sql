-- The category report after every run, by brute force: current orders and products as of each version.
WITH runs AS (SELECT run_id, min(ingestion_timestamp) AS first_ts
              FROM (SELECT run_id, ingestion_timestamp FROM bronze_orders
                    UNION ALL SELECT run_id, ingestion_timestamp FROM bronze_products) GROUP BY run_id),
v AS (SELECT run_id, row_number() OVER (ORDER BY first_ts NULLS FIRST, run_id NULLS FIRST) - 1 AS version FROM runs),
o AS (SELECT x.*, v.version AS bv FROM bronze_orders x JOIN v ON x.run_id IS NOT DISTINCT FROM v.run_id),
p AS (SELECT x.*, v.version AS bv FROM bronze_products x JOIN v ON x.run_id IS NOT DISTINCT FROM v.run_id),
oc AS (SELECT vv.version AS at, o.* FROM v vv JOIN o ON o.bv <= vv.version
       QUALIFY row_number() OVER (PARTITION BY vv.version, o.order_id ORDER BY o.ingestion_timestamp DESC NULLS LAST, o.run_id DESC NULLS LAST, o.year DESC, o.month DESC, o.day DESC) = 1),
pc AS (SELECT vv.version AS at, p.* FROM v vv JOIN p ON p.bv <= vv.version
       QUALIFY row_number() OVER (PARTITION BY vv.version, p.product_id ORDER BY p.ingestion_timestamp DESC NULLS LAST, p.run_id DESC NULLS LAST, p.year DESC, p.month DESC, p.day DESC) = 1),
g AS (SELECT oc.at, pc.category, sum(oc.total_amount) AS s, count(*) AS n, count(oc.total_amount) AS k
      FROM oc JOIN pc ON oc.at = pc.at AND oc.product_id = pc.product_id WHERE oc.status = 'completed'
      GROUP BY oc.at, pc.category)
SELECT CAST(g.at AS INTEGER) AS version, v.run_id, g.category, CAST(g.s AS DECIMAL(22,2)) AS total_revenue, g.n AS order_count,
       CASE WHEN k > 0 THEN CAST(sign(s) * ((abs(CAST(s * 100 AS HUGEINT)) * 20000 + k) // (2 * k)) / 1000000 AS DECIMAL(16,6)) END AS avg_order_value
FROM g JOIN v ON g.at = v.version
