WITH rows AS (SELECT p.product_category AS g, o.order_id, i.price FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key WHERE o.order_status = 'delivered'),
sc AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1),
t AS (SELECT g, sum(price) AS revenue, count(*) AS units_sold FROM rows GROUP BY 1 ORDER BY revenue DESC, g ASC NULLS LAST LIMIT 20),
a AS (SELECT d.g, avg(sc.s) AS avg_score FROM (SELECT DISTINCT g, order_id FROM rows) d JOIN sc ON d.order_id = sc.order_id GROUP BY 1)
SELECT t.g AS product_category, revenue, units_sold, a.avg_score,
  rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank, rank() OVER (ORDER BY units_sold DESC)::INT AS volume_rank,
  rank() OVER (ORDER BY a.avg_score DESC NULLS LAST)::INT AS score_rank
FROM t LEFT JOIN a ON t.g IS NOT DISTINCT FROM a.g
