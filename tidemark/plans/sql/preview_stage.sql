-- The five current orders with the smallest order_id.
SELECT * FROM (SELECT * FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1) ORDER BY order_id LIMIT 5
