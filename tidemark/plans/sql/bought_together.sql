WITH orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
bought AS (SELECT DISTINCT customer_id, product_id FROM orders WHERE status = 'completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT product_a, product_b, both_customers, a.n AS a_customers, b.n AS b_customers,
       both_customers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
