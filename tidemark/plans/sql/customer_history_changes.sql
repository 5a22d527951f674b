-- Customer snapshots whose attributes differ from the customer's previous snapshot.
WITH b AS (SELECT run_id, ingestion_timestamp,
                  row_number() OVER (ORDER BY ingestion_timestamp NULLS FIRST, run_id NULLS FIRST) AS version
           FROM (SELECT DISTINCT run_id, ingestion_timestamp FROM bronze_customers)),
snap AS (SELECT c.*, b.version FROM bronze_customers c JOIN b
           ON c.run_id IS NOT DISTINCT FROM b.run_id AND c.ingestion_timestamp IS NOT DISTINCT FROM b.ingestion_timestamp
         QUALIFY row_number() OVER (PARTITION BY c.customer_id, b.version ORDER BY c.year DESC, c.month DESC, c.day DESC) = 1),
moves AS (SELECT customer_id, run_id, ingestion_timestamp,
                 list_filter([CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
                              CASE WHEN email IS DISTINCT FROM lag(email) OVER w THEN 'email' END,
                              CASE WHEN first_name IS DISTINCT FROM lag(first_name) OVER w THEN 'first_name' END,
                              CASE WHEN last_name IS DISTINCT FROM lag(last_name) OVER w THEN 'last_name' END], lambda x: x IS NOT NULL) AS changed_columns,
                 row_number() OVER w AS n
          FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY version))
SELECT customer_id, run_id, ingestion_timestamp, changed_columns FROM moves WHERE n > 1 AND len(changed_columns) > 0
