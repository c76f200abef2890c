WITH m AS (SELECT p.product_category AS g, date_trunc('month', o.order_purchase_timestamp)::DATE AS ms,
              count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
       FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key WHERE o.order_status = 'delivered' GROUP BY 1, 2),
b AS (SELECT min(date_trunc('month', order_purchase_timestamp))::DATE AS lo, max(date_trunc('month', order_purchase_timestamp))::DATE AS hi FROM fact_orders),
grid AS (SELECT g, unnest(generate_series((SELECT lo FROM b), (SELECT hi FROM b), INTERVAL 1 MONTH))::DATE AS ms FROM (SELECT DISTINCT g FROM m))
SELECT grid.g AS product_category, grid.ms AS month_start, coalesce(m.orders, 0) AS orders, coalesce(m.revenue, 0) AS revenue
FROM grid LEFT JOIN m ON grid.g IS NOT DISTINCT FROM m.g AND grid.ms = m.ms
