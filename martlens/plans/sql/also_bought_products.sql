WITH m AS (SELECT DISTINCT o.customer_key, i.product_key FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
           WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL),
c AS (SELECT product_key, count(*) AS a_customers FROM m GROUP BY 1),
p AS (SELECT a.product_key AS a, b.product_key AS b, count(*) AS shared FROM m a JOIN m b ON a.customer_key = b.customer_key AND a.product_key <> b.product_key GROUP BY 1, 2),
r AS (SELECT a, b, shared, row_number() OVER (PARTITION BY a ORDER BY shared DESC, b) AS rk FROM p)
SELECT r.a AS product_key, rk::INT AS rank, r.b AS also_bought_key, shared AS shared_customers, c.a_customers
FROM r JOIN c ON r.a = c.product_key WHERE rk <= 5
