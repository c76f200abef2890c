SELECT 'score_1_to_5' AS rule, count(score) AS checked_rows, count(*) FILTER (WHERE score IS NOT NULL AND NOT (score BETWEEN 1 AND 5)) AS failing_rows FROM fact_reviews
UNION ALL SELECT 'status_known' AS rule, count(order_status) AS checked_rows, count(*) FILTER (WHERE order_status IS NOT NULL AND NOT (order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))) AS failing_rows FROM fact_orders
UNION ALL SELECT 'payment_type_known' AS rule, count(type) AS checked_rows, count(*) FILTER (WHERE type IS NOT NULL AND NOT (type IN ('card', 'bank_slip', 'voucher', 'debit', 'undefined'))) AS failing_rows FROM fact_payments
UNION ALL SELECT 'lateness_not_early' AS rule, count(diff_hours_delivered_to_estimated) AS checked_rows, count(*) FILTER (WHERE diff_hours_delivered_to_estimated IS NOT NULL AND NOT (diff_hours_delivered_to_estimated <= 0)) AS failing_rows FROM fact_orders
UNION ALL SELECT 'late_flag_binary' AS rule, count(flag_delivered_after_estimated) AS checked_rows, count(*) FILTER (WHERE flag_delivered_after_estimated IS NOT NULL AND NOT (flag_delivered_after_estimated IN (0, 1))) AS failing_rows FROM fact_orders
UNION ALL SELECT 'price_positive' AS rule, count(price) AS checked_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT (price > 0)) AS failing_rows FROM fact_order_items
