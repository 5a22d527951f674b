-- Seeded orders (seed 0, 500 rows, dates in the year before 2026-12-15 UTC) over the source customers and products.
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pos
           FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
p AS (SELECT product_id, price, row_number() OVER (ORDER BY product_id) AS pos
      FROM shop_products WHERE product_id IS NOT NULL),
d AS (SELECT i AS order_id,
             ('0x' || substr(md5('0:customer:' || i), 1, 15))::BIGINT % (SELECT count(*) FROM c) + 1 AS cpos,
             ('0x' || substr(md5('0:product:' || i), 1, 15))::BIGINT % (SELECT count(*) FROM p) + 1 AS ppos,
             CAST(('0x' || substr(md5('0:quantity:' || i), 1, 15))::BIGINT % 5 + 1 AS INTEGER) AS quantity,
             (['completed', 'pending', 'cancelled', 'refunded'])[('0x' || substr(md5('0:status:' || i), 1, 15))::BIGINT % 4 + 1] AS status,
             to_timestamp(1765756800 + ('0x' || substr(md5('0:order_date:' || i), 1, 15))::BIGINT % 31536000) AS order_date
      FROM range(1, 501) t(i))
SELECT d.order_id, c.customer_id, p.product_id, d.quantity,
       CAST(p.price * d.quantity AS DECIMAL(12,2)) AS total_amount, d.status, d.order_date
FROM d JOIN c ON d.cpos = c.pos JOIN p ON d.ppos = p.pos
