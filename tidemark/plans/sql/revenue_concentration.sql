WITH orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST, run_id DESC NULLS LAST, year DESC, month DESC, day DESC) = 1
),
spent AS (SELECT customer_id, coalesce(sum(total_amount), 0) AS revenue FROM orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id),
running AS (
    SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS running_revenue, sum(revenue) OVER () AS total
    FROM spent WINDOW w AS (ORDER BY revenue DESC, customer_id)
)
SELECT customer_id, revenue, position, running_revenue, running_revenue::DOUBLE / nullif(total, 0)::DOUBLE AS running_share, 5 * (running_revenue - revenue) < 4 * total AS in_first_80
FROM running
