SELECT c.customer_state, c.customer_city, count(DISTINCT o.order_id) AS no_of_orders, sum(i.price) AS revenue,
       100.0 * sum(i.price)::DOUBLE / sum(sum(i.price)) OVER ()::DOUBLE AS pct_revenue
FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
JOIN dim_customers c ON o.customer_key = c.customer_key
WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL
GROUP BY c.customer_state, c.customer_city
