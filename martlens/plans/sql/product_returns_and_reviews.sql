WITH rows_ AS (
  SELECT i.order_id, i.product_key, i.is_returned
  FROM fact_order_items i JOIN fact_orders o USING (order_id) WHERE o.order_status = 'delivered'
), units AS (
  SELECT product_key, count(*) AS units_sold,
         100.0 * count(*) FILTER (WHERE is_returned) / nullif(count(is_returned), 0) AS return_pct
  FROM rows_ GROUP BY product_key
), scores AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY order_id HAVING avg(score) IS NOT NULL
), per AS (
  SELECT product_key, count(*) AS reviewed_orders, avg(s) AS avg_score, 100.0 * count(*) FILTER (WHERE s <= 2) / count(*) AS negative_pct
  FROM (SELECT DISTINCT product_key, order_id FROM rows_) JOIN scores USING (order_id) GROUP BY product_key
)
SELECT u.product_key, units_sold, return_pct, coalesce(reviewed_orders, 0) AS reviewed_orders, avg_score, negative_pct,
       coalesce(avg_score < 3, false) OR coalesce(return_pct > 40, false) AS is_flagged
FROM units u LEFT JOIN per p ON u.product_key = p.product_key
