SELECT o.order_purchase_timestamp::DATE AS order_date, count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
