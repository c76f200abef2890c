WITH s AS (SELECT p.product_category AS g, i.seller_key, sum(i.price) AS rev FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key
           WHERE o.order_status = 'delivered' GROUP BY 1, 2),
t AS (SELECT g, sum(rev) AS revenue, count(*) AS sellers FROM s GROUP BY 1),
top AS (SELECT g, seller_key, rev, row_number() OVER (PARTITION BY g ORDER BY rev DESC, seller_key) AS rn FROM s)
SELECT t.g AS product_category, sellers, revenue, top.seller_key AS top_seller_key,
  top.rev::DOUBLE / NULLIF(revenue, 0)::DOUBLE AS top_seller_share,
  (SELECT sum((s.rev::DOUBLE / NULLIF(t.revenue, 0)::DOUBLE) ^ 2) FROM s WHERE s.g IS NOT DISTINCT FROM t.g) AS hhi
FROM t JOIN top ON t.g IS NOT DISTINCT FROM top.g AND top.rn = 1
