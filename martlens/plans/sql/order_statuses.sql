SELECT DISTINCT order_status FROM fact_orders
