WITH m AS (
  SELECT year(o.order_purchase_timestamp) AS y, month(o.order_purchase_timestamp) AS mo, sum(i.price) AS revenue
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2),
g AS (SELECT (revenue - lag(revenue) OVER (ORDER BY y, mo))::DOUBLE / NULLIF(lag(revenue) OVER (ORDER BY y, mo), 0)::DOUBLE AS g FROM m)
SELECT avg(g) AS growth_rate FROM g
