WITH ref AS (SELECT max(order_purchase_timestamp)::DATE AS r FROM fact_orders)
SELECT customer_key, max(ts) AS last_order, count(DISTINCT order_id) AS orders,
  ((SELECT r FROM ref) - max(ts)::DATE)::INT AS days_since_last, ((SELECT r FROM ref) - max(ts)::DATE) > 180 AS is_churned
FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1
