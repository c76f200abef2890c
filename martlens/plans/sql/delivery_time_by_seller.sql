WITH p AS (SELECT DISTINCT i.seller_key, o.order_id, o.order_purchase_timestamp AS pt, o.delivered_timestamp AS dt, o.estimated_timestamp AS et
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id WHERE o.order_status = 'delivered' AND o.delivered_timestamp IS NOT NULL)
SELECT seller_key, count(*) AS orders, avg((epoch_us(dt) - epoch_us(pt)) / 86400000000.0) AS avg_delivery_days, avg((epoch_us(et) - epoch_us(pt)) / 86400000000.0) AS avg_promised_days,
  100.0 * count(*) FILTER (WHERE dt > et) / count(*) AS late_pct
FROM p GROUP BY 1
