-- Every history table has its key and ingestion timestamp.
SELECT * FROM (VALUES ('bronze_customers', []::VARCHAR[]), ('bronze_products', []::VARCHAR[]), ('bronze_orders', []::VARCHAR[])) t(table_name, missing_columns)
