SELECT 'orders_customer' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows, count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS orphan_rows FROM fact_orders
UNION ALL SELECT 'items_order' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS orphan_rows FROM fact_order_items
UNION ALL SELECT 'items_product' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE product_key IS NULL) AS null_rows, count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS orphan_rows FROM fact_order_items
UNION ALL SELECT 'items_seller' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE seller_key IS NULL) AS null_rows, count(*) FILTER (WHERE seller_key IS NOT NULL AND seller_key NOT IN (SELECT seller_key FROM dim_sellers WHERE seller_key IS NOT NULL)) AS orphan_rows FROM fact_order_items
UNION ALL SELECT 'payments_order' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS orphan_rows FROM fact_payments
UNION ALL SELECT 'reviews_order' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)) AS orphan_rows FROM fact_reviews
UNION ALL SELECT 'customers_zip' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE customer_zip_prefix IS NULL) AS null_rows, count(*) FILTER (WHERE customer_zip_prefix IS NOT NULL AND customer_zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS orphan_rows FROM dim_customers
UNION ALL SELECT 'sellers_zip' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE seller_zip_prefix IS NULL) AS null_rows, count(*) FILTER (WHERE seller_zip_prefix IS NOT NULL AND seller_zip_prefix NOT IN (SELECT zip_prefix FROM geolocation WHERE zip_prefix IS NOT NULL)) AS orphan_rows FROM dim_sellers
UNION ALL SELECT 'orders_items' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_order_items WHERE order_id IS NOT NULL)) AS orphan_rows FROM fact_orders
