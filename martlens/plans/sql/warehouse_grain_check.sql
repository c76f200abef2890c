SELECT 'dim_customers' AS table_name, 'customer_key' AS grain_key, (SELECT count(*) FROM dim_customers) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customers)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'dim_products' AS table_name, 'product_key' AS grain_key, (SELECT count(*) FROM dim_products) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM dim_products WHERE product_key IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'dim_sellers' AS table_name, 'seller_key' AS grain_key, (SELECT count(*) FROM dim_sellers) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_sellers)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT seller_key FROM dim_sellers WHERE seller_key IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM dim_sellers WHERE seller_key IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_sellers WHERE seller_key IS NOT NULL GROUP BY seller_key HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'fact_orders' AS table_name, 'order_id' AS grain_key, (SELECT count(*) FROM fact_orders) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_orders)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM fact_orders WHERE order_id IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'fact_order_items' AS table_name, 'order_id,order_item_id' AS grain_key, (SELECT count(*) FROM fact_order_items) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_order_items)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM fact_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM fact_order_items WHERE order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'fact_payments' AS table_name, 'order_id,payment_seq' AS grain_key, (SELECT count(*) FROM fact_payments) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_payments)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_seq FROM fact_payments WHERE order_id IS NOT NULL AND payment_seq IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM fact_payments WHERE order_id IS NULL OR payment_seq IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_payments WHERE order_id IS NOT NULL AND payment_seq IS NOT NULL GROUP BY order_id, payment_seq HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'fact_reviews' AS table_name, 'review_id' AS grain_key, (SELECT count(*) FROM fact_reviews) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_reviews)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT review_id FROM fact_reviews WHERE review_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM fact_reviews WHERE review_id IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'marketing_spend' AS table_name, 'month_start,channel' AS grain_key, (SELECT count(*) FROM marketing_spend) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_spend)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT month_start, channel FROM marketing_spend WHERE month_start IS NOT NULL AND channel IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM marketing_spend WHERE month_start IS NULL OR channel IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM marketing_spend WHERE month_start IS NOT NULL AND channel IS NOT NULL GROUP BY month_start, channel HAVING count(*) > 1)) AS repeated_key_rows
UNION ALL SELECT 'geolocation' AS table_name, 'zip_prefix' AS grain_key, (SELECT count(*) FROM geolocation) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM geolocation WHERE zip_prefix IS NULL) AS null_key_rows,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geolocation WHERE zip_prefix IS NOT NULL GROUP BY zip_prefix HAVING count(*) > 1)) AS repeated_key_rows
