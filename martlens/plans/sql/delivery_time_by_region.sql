WITH r AS (SELECT c.customer_region, (epoch_us(o.delivered_timestamp) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS dd,
                  (epoch_us(o.estimated_timestamp) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS pd
           FROM fact_orders o JOIN dim_customers c ON o.customer_key = c.customer_key
           WHERE o.order_status = 'delivered' AND o.delivered_timestamp IS NOT NULL)
SELECT customer_region, count(*) AS orders, avg(dd) AS avg_delivery_days, avg(pd) AS avg_promised_days,
  100.0 * (avg(dd) / (SELECT avg(dd) FROM r) - 1) AS pct_vs_overall
FROM r GROUP BY 1
