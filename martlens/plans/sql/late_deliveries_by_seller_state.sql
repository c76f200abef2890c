WITH a AS (SELECT s.seller_state, count(DISTINCT o.order_id) AS total_orders, sum(o.flag_delivered_after_estimated) AS late, count(*) AS n
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_sellers s ON i.seller_key = s.seller_key WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT seller_state, total_orders, late::BIGINT AS total_late_deliveries, (((20000 * (late) + (n)) // (2 * (n))) / 100.0) AS late_pct FROM a
