WITH r AS (SELECT s.seller_state, c.customer_state, o.order_id, i.price, (epoch_us(o.delivered_timestamp) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS dd
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_sellers s ON i.seller_key = s.seller_key JOIN dim_customers c ON o.customer_key = c.customer_key
           WHERE o.order_status = 'delivered'),
d AS (SELECT DISTINCT seller_state, customer_state, order_id, dd FROM r)
SELECT a.seller_state, a.customer_state, a.orders, a.revenue, b.avg_delivery_days
FROM (SELECT seller_state, customer_state, count(DISTINCT order_id) AS orders, sum(price) AS revenue FROM r GROUP BY 1, 2) a
JOIN (SELECT seller_state, customer_state, avg(dd) AS avg_delivery_days FROM d GROUP BY 1, 2) b USING (seller_state, customer_state)
