SELECT count(DISTINCT order_purchase_timestamp::DATE) AS active_days FROM fact_orders
