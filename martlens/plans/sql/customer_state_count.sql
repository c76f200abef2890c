SELECT count(DISTINCT customer_state) AS n_distinct FROM dim_customers
