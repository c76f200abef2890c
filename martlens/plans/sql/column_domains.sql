SELECT 'dim_customers.customer_city' AS column_name, customer_city AS value, count(*) AS rows_with_value FROM dim_customers GROUP BY 2
UNION ALL SELECT 'dim_customers.customer_state', customer_state, count(*) FROM dim_customers GROUP BY 2
UNION ALL SELECT 'dim_sellers.seller_city', seller_city, count(*) FROM dim_sellers GROUP BY 2
UNION ALL SELECT 'dim_sellers.seller_state', seller_state, count(*) FROM dim_sellers GROUP BY 2
UNION ALL SELECT 'fact_orders.order_status', order_status, count(*) FROM fact_orders GROUP BY 2
UNION ALL SELECT 'fact_payments.type', type, count(*) FROM fact_payments GROUP BY 2
