WITH latest AS (SELECT max(order_purchase_timestamp) AS t FROM fact_orders),
units AS (SELECT order_id, order_item_id, any_value(price) AS price FROM fact_order_items GROUP BY ALL),
value AS (SELECT order_id, sum(price) AS v FROM units GROUP BY order_id),
due AS (
  SELECT o.order_id, customer_key, order_status, estimated_timestamp,
         CAST(floor(epoch(t - estimated_timestamp) / 86400) AS INTEGER) AS days_overdue,
         CAST(coalesce(v, 0) AS DECIMAL(22, 2)) AS order_value
  FROM fact_orders o CROSS JOIN latest LEFT JOIN value USING (order_id)
  WHERE delivered_timestamp IS NULL AND order_status NOT IN ('delivered', 'canceled', 'unavailable') AND estimated_timestamp < t
)
SELECT row_number() OVER (ORDER BY order_value DESC, estimated_timestamp, order_id) AS priority, * FROM due
