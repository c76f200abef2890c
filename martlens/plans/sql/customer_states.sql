SELECT DISTINCT customer_state FROM dim_customers
