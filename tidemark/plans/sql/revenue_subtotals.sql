WITH orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
labelled AS (
    SELECT category, status, country, date_trunc('month', order_date)::DATE AS order_month, total_amount
    FROM orders LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
)
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(status) = 0 THEN 'status' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(order_month) = 0 THEN 'order_month' END) AS grouped_by,
       category, status, country, order_month, count(*) AS order_count, sum(total_amount) AS revenue
FROM labelled GROUP BY CUBE (category, status, country, order_month)
