WITH r AS (SELECT c.customer_state, (epoch_us(o.delivered_timestamp) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS dd, o.flag_delivered_after_estimated AS f, s.s
           FROM fact_orders o JOIN dim_customers c ON o.customer_key = c.customer_key
           LEFT JOIN (SELECT order_id, avg(score) AS s FROM fact_reviews GROUP BY 1) s ON o.order_id = s.order_id
           WHERE o.order_status = 'delivered')
SELECT customer_state, count(*) AS orders, avg(dd) AS avg_delivery_days,
  100.0 * count(*) FILTER (WHERE f = 1) / NULLIF(count(f), 0) AS late_pct, avg(s) AS avg_score
FROM r GROUP BY 1
