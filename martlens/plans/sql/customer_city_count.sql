SELECT count(DISTINCT customer_city) AS n_distinct FROM dim_customers
