-- Keys whose latest row is not from their table's newest batch: deleted at the source.
WITH hist AS (
  SELECT 'customers' AS table_name, customer_id AS key, run_id, ingestion_timestamp, year, month, day FROM bronze_customers
  UNION ALL SELECT 'products', product_id, run_id, ingestion_timestamp, year, month, day FROM bronze_products
  UNION ALL SELECT 'orders', order_id, run_id, ingestion_timestamp, year, month, day FROM bronze_orders),
newest AS (SELECT table_name, run_id, ingestion_timestamp FROM hist
           QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST) = 1),
cur AS (SELECT * FROM hist
        QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1)
SELECT c.table_name, c.key, c.run_id AS last_run_id, c.ingestion_timestamp AS last_ingestion_timestamp
FROM cur c JOIN newest n ON c.table_name = n.table_name
WHERE NOT (c.run_id IS NOT DISTINCT FROM n.run_id AND c.ingestion_timestamp IS NOT DISTINCT FROM n.ingestion_timestamp)
