SELECT count(*) AS total_rows, count(customer_city) AS non_null_cities FROM dim_customers
