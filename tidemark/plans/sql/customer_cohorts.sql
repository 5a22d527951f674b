WITH orders AS (
    SELECT * FROM bronze_orders 
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
known AS (
    SELECT customer_id, date_trunc('month', order_date)::date AS month, total_amount FROM orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM known GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::int AS month_number, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, sum(total_amount) AS total_spent,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM known JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
