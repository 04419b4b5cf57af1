WITH b AS (SELECT DISTINCT order_id, product_id FROM final_silver WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM final_silver WHERE order_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.n AS support,
       (p.orders / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs p, n JOIN single sa ON sa.product_id = p.product_a JOIN single sb ON sb.product_id = p.product_b
