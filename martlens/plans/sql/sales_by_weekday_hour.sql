WITH c AS (SELECT w AS weekday, h AS hour FROM range(1, 8) t(w), range(0, 24) u(h)),
x AS (SELECT isodow(o.order_purchase_timestamp) AS weekday, hour(o.order_purchase_timestamp) AS hour,
        count(DISTINCT o.order_id) AS orders, sum(i.price) AS revenue
      FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
      WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT c.weekday, c.hour, coalesce(x.orders, 0) AS orders, coalesce(x.revenue, 0) AS revenue
FROM c LEFT JOIN x ON c.weekday = x.weekday AND c.hour = x.hour
