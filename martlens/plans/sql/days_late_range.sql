SELECT max(trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT) AS max_days_late, min(trunc((-o.diff_hours_delivered_to_estimated) / 24.0)::INT) AS min_days_late
FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN (SELECT DISTINCT order_id FROM fact_reviews) r ON o.order_id = r.order_id WHERE o.order_status = 'delivered'
