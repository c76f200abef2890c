SELECT DISTINCT customer_city FROM dim_customers
