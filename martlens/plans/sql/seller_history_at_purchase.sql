WITH pairs AS (
    SELECT DISTINCT o.order_id, i.seller_key, o.order_purchase_timestamp, o.order_status, o.delivered_timestamp, o.estimated_timestamp
    FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
), deliveries AS (
    SELECT seller_key, delivered_timestamp AS at, CAST(delivered_timestamp > estimated_timestamp AS INTEGER) AS late
    FROM pairs WHERE order_status = 'delivered' AND delivered_timestamp IS NOT NULL
)
SELECT p.order_id, p.seller_key, p.order_purchase_timestamp,
       count(d.at) AS past_deliveries,
       CAST(coalesce(sum(d.late), 0) AS BIGINT) AS past_late,
       CASE WHEN count(d.at) > 0 THEN 100.0 * sum(d.late) / count(d.at) END AS past_late_pct
FROM pairs p LEFT JOIN deliveries d ON d.seller_key = p.seller_key AND d.at < p.order_purchase_timestamp
GROUP BY ALL
