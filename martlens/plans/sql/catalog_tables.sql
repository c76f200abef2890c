SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM (DESCRIBE dim_customers))::INT AS column_count, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products' AS table_name, (SELECT count(*) FROM (DESCRIBE dim_products))::INT AS column_count, (SELECT count(*) FROM dim_products) AS row_count
UNION ALL SELECT 'dim_sellers' AS table_name, (SELECT count(*) FROM (DESCRIBE dim_sellers))::INT AS column_count, (SELECT count(*) FROM dim_sellers) AS row_count
UNION ALL SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM (DESCRIBE fact_orders))::INT AS column_count, (SELECT count(*) FROM fact_orders) AS row_count
UNION ALL SELECT 'fact_order_items' AS table_name, (SELECT count(*) FROM (DESCRIBE fact_order_items))::INT AS column_count, (SELECT count(*) FROM fact_order_items) AS row_count
UNION ALL SELECT 'fact_payments' AS table_name, (SELECT count(*) FROM (DESCRIBE fact_payments))::INT AS column_count, (SELECT count(*) FROM fact_payments) AS row_count
UNION ALL SELECT 'fact_reviews' AS table_name, (SELECT count(*) FROM (DESCRIBE fact_reviews))::INT AS column_count, (SELECT count(*) FROM fact_reviews) AS row_count
UNION ALL SELECT 'marketing_spend' AS table_name, (SELECT count(*) FROM (DESCRIBE marketing_spend))::INT AS column_count, (SELECT count(*) FROM marketing_spend) AS row_count
UNION ALL SELECT 'geolocation' AS table_name, (SELECT count(*) FROM (DESCRIBE geolocation))::INT AS column_count, (SELECT count(*) FROM geolocation) AS row_count
