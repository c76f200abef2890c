WITH b AS (SELECT DISTINCT i.order_id, p.product_category AS c FROM fact_order_items i JOIN dim_products p ON i.product_key = p.product_key
           WHERE p.product_category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM fact_order_items),
s1 AS (SELECT c AS itemset, 1 AS size, count(*) AS orders FROM b GROUP BY 1),
s2 AS (SELECT x.c || '|' || y.c AS itemset, 2 AS size, count(*) AS orders FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c GROUP BY 1),
s3 AS (SELECT x.c || '|' || y.c || '|' || z.c AS itemset, 3 AS size, count(*) AS orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c JOIN b z ON y.order_id = z.order_id AND y.c < z.c GROUP BY 1),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT itemset, size::INT AS size, orders, orders::DOUBLE / (SELECT n FROM n) AS support FROM a WHERE orders >= 0.001 * (SELECT n FROM n)
