SELECT customer_key, count(DISTINCT order_id) AS order_count, CASE WHEN count(DISTINCT order_id) >= 2 THEN 'Y' ELSE 'N' END AS retention
FROM (SELECT customer_key, order_id, order_purchase_timestamp AS ts FROM fact_orders WHERE customer_key IS NOT NULL) GROUP BY 1
