SELECT c.customer_state, date_trunc('month', o.order_purchase_timestamp)::DATE AS month_start, count(*) AS delivered_orders,
  count(*) FILTER (WHERE o.flag_delivered_after_estimated = 1) AS late_orders,
  count(*) FILTER (WHERE o.flag_delivered_after_estimated IS NULL) AS unknown_orders
FROM fact_orders o JOIN dim_customers c ON o.customer_key = c.customer_key
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
