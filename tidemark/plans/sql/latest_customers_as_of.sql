-- Current customers as of 2026-12-08 02:05 UTC.
SELECT * FROM bronze_customers WHERE (ingestion_timestamp IS NULL OR ingestion_timestamp <= TIMESTAMPTZ '2026-12-08 02:05:00+00') QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
