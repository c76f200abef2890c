WITH rows AS (SELECT p.product_category AS g, o.order_id, i.is_returned FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key
              WHERE o.order_status = 'delivered'),
sc AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1),
u AS (SELECT g, count(*) AS units_sold, 100.0 * count(*) FILTER (WHERE is_returned) / NULLIF(count(is_returned), 0) AS return_pct FROM rows GROUP BY 1),
s AS (SELECT d.g, avg(sc.s) AS avg_score, 100.0 * count(*) FILTER (WHERE sc.s <= 2) / count(*) AS negative_pct
      FROM (SELECT DISTINCT g, order_id FROM rows) d JOIN sc ON d.order_id = sc.order_id GROUP BY 1)
SELECT u.g AS product_category, units_sold, return_pct, avg_score, negative_pct,
  coalesce(avg_score < 3, false) OR coalesce(return_pct > 40, false) AS is_flagged
FROM u LEFT JOIN s ON u.g IS NOT DISTINCT FROM s.g
