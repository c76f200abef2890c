WITH m AS (
  SELECT year(o.order_purchase_timestamp) AS year, month(o.order_purchase_timestamp) AS month, sum(i.price) AS revenue
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT year, month, revenue, lag(revenue) OVER (ORDER BY year, month) AS previous_month_revenue,
       (revenue - lag(revenue) OVER (ORDER BY year, month))::DOUBLE / NULLIF(lag(revenue) OVER (ORDER BY year, month), 0)::DOUBLE
         AS pct_growth_from_previous_month
FROM m
