WITH o AS (SELECT * FROM fact_orders WHERE customer_key IS NOT NULL),
first_ AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY order_purchase_timestamp, order_id) = 1
), scores AS (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY order_id
), per AS (
  SELECT CASE WHEN flag_delivered_after_estimated = 1 THEN 'late' WHEN flag_delivered_after_estimated IS NULL THEN 'unknown' ELSE 'on time' END AS delivery,
         CASE WHEN s <= 2 THEN 'negative' WHEN s IS NULL THEN 'none' ELSE 'other' END AS review,
         EXISTS (SELECT 1 FROM o WHERE o.customer_key = f.customer_key AND o.order_purchase_timestamp > f.order_purchase_timestamp
                 AND o.order_purchase_timestamp <= f.order_purchase_timestamp + INTERVAL 180 DAY) AS again
  FROM first_ f LEFT JOIN scores USING (order_id)
  WHERE f.order_purchase_timestamp <= (SELECT max(order_purchase_timestamp) FROM fact_orders) - INTERVAL 180 DAY
)
SELECT delivery, review, count(*) AS customers, count(*) FILTER (WHERE again) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE again) / count(*) AS repeat_pct
FROM per GROUP BY delivery, review
