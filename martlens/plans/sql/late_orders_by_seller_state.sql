WITH d AS (SELECT DISTINCT s.seller_state, o.order_id, o.flag_delivered_after_estimated AS f
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_sellers s ON i.seller_key = s.seller_key WHERE o.order_status = 'delivered'),
a AS (SELECT seller_state, count(DISTINCT order_id) AS total_orders, sum(f) AS late FROM d GROUP BY 1)
SELECT seller_state, total_orders, late::BIGINT AS total_late_deliveries, (((20000 * (late) + (total_orders)) // (2 * (total_orders))) / 100.0) AS late_pct FROM a
