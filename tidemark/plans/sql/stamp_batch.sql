-- Source orders stamped with run 'run-2026-12-15' at 2026-12-15 02:00 UTC.
SELECT *, DATE '2026-12-15' AS ingestion_date, 2026 AS year, 12 AS month, 15 AS day,
       TIMESTAMPTZ '2026-12-15 02:00:00+00' AS ingestion_timestamp, 'run-2026-12-15' AS run_id
FROM shop_orders
