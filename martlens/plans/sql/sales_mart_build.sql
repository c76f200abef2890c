SELECT i.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp, o.flag_delivered_after_estimated,
       o.customer_key, c.customer_state, c.customer_region, i.product_key, p.product_category, i.seller_key, s.seller_state,
       i.price, i.freight_value, i.is_returned, r.review_score
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM fact_order_items) i
JOIN fact_orders o ON i.order_id = o.order_id
LEFT JOIN dim_customers c ON o.customer_key = c.customer_key
LEFT JOIN dim_products p ON i.product_key = p.product_key
LEFT JOIN dim_sellers s ON i.seller_key = s.seller_key
LEFT JOIN (SELECT order_id, avg(score) AS review_score FROM (SELECT DISTINCT * FROM fact_reviews) GROUP BY 1) r ON i.order_id = r.order_id
