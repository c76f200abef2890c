SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, order_status, count(order_id) AS orders,
  100.0 * count(order_id) / sum(count(order_id)) OVER (PARTITION BY date_trunc('month', order_purchase_timestamp)::DATE) AS month_pct
FROM fact_orders GROUP BY 1, 2
