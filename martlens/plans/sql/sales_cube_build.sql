WITH units AS (
  SELECT DISTINCT ON (i.order_id, i.order_item_id) i.order_id, o.customer_key, i.price,
    CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, c.customer_state, p.product_category
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
  LEFT JOIN dim_customers c ON c.customer_key = o.customer_key LEFT JOIN dim_products p ON p.product_key = i.product_key
)
SELECT GROUPING(month_start) = 1 AS all_months, GROUPING(customer_state) = 1 AS all_states, GROUPING(product_category) = 1 AS all_categories,
  month_start, customer_state, product_category, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_key) AS customers,
  COUNT(*) AS units, SUM(price) AS revenue
FROM units GROUP BY CUBE (month_start, customer_state, product_category)
