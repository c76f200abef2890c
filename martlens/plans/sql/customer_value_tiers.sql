WITH t AS (SELECT o.customer_key, sum(i.price) AS ltv, count(DISTINCT o.order_id) AS order_count,
          min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
   FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
   WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1)
SELECT customer_key, ltv, order_count, (last_ts::DATE - first_ts::DATE)::INT AS lifespan_days,
  CASE ntile(3) OVER (ORDER BY ltv DESC, customer_key) WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS tier
FROM t
