WITH m AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS ms, count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(date_trunc('month', order_purchase_timestamp))::DATE FROM fact_orders),
                                      (SELECT max(date_trunc('month', order_purchase_timestamp))::DATE FROM fact_orders), INTERVAL 1 MONTH))::DATE AS ms)
SELECT cal.ms AS month_start, coalesce(m.orders, 0) AS orders, coalesce(m.revenue, 0) AS revenue FROM cal LEFT JOIN m ON cal.ms = m.ms
