WITH snapshots AS (
    SELECT order_id, ingestion_timestamp AS shown, coalesce(status = 'pending', false) AS pending, min(order_date) OVER (PARTITION BY order_id) AS placed
    FROM bronze_orders WHERE ingestion_timestamp IS NOT NULL
),
seen AS (SELECT order_id, any_value(placed) AS placed, min(shown) FILTER (pending) AS first, max(shown) AS last FROM snapshots GROUP BY order_id HAVING any_value(placed) IS NOT NULL AND first IS NOT NULL),
watched AS (
    SELECT s.order_id, floor((epoch_us(first) - epoch_us(s.placed)) / 86400000000)::INT AS first_age,
           floor((epoch_us(coalesce(min(r.shown), last)) - epoch_us(s.placed)) / 86400000000)::INT AS last_age, min(r.shown) IS NOT NULL AS gone
    FROM seen s LEFT JOIN snapshots r ON r.order_id = s.order_id AND NOT r.pending AND r.shown > first
    GROUP BY s.order_id, s.placed, first, last
),
ages AS (SELECT last_age AS age_days, count(*) AS left_pending FROM watched WHERE gone GROUP BY last_age),
risk AS (SELECT age_days, left_pending, count(*) AS at_risk FROM ages JOIN watched ON age_days BETWEEN first_age AND last_age GROUP BY ALL)
SELECT age_days, at_risk, left_pending, product(1 - left_pending / at_risk) OVER (ORDER BY age_days) AS still_pending FROM risk
