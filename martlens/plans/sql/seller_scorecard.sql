WITH rows AS (SELECT i.seller_key, o.order_id, o.flag_delivered_after_estimated AS flag, i.product_key, i.price FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id WHERE o.order_status = 'delivered'),
sc AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1),
b AS (SELECT seller_key, count(DISTINCT order_id) AS orders, count(*) AS units, sum(price) AS revenue FROM rows GROUP BY 1),
so AS (SELECT DISTINCT seller_key, order_id, flag FROM rows),
l AS (SELECT so.seller_key, 100.0 * count(*) FILTER (WHERE flag = 1) / NULLIF(count(flag), 0) AS late_pct, avg(sc.s) AS avg_score
      FROM so LEFT JOIN sc ON so.order_id = sc.order_id GROUP BY 1),
c AS (SELECT r.seller_key, count(DISTINCT p.product_category) AS categories FROM rows r LEFT JOIN dim_products p ON r.product_key = p.product_key GROUP BY 1)
SELECT b.seller_key, orders, units, revenue, late_pct, avg_score, categories FROM b JOIN l USING (seller_key) JOIN c USING (seller_key)
