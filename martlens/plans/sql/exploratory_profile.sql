WITH c AS (SELECT count(DISTINCT customer_city) AS a, count(DISTINCT customer_state) AS b, count(*) AS r, count(customer_city) AS n FROM dim_customers),
p AS (SELECT count(DISTINCT product_category) AS k FROM dim_products),
o AS (SELECT min(order_purchase_timestamp) AS lo, max(order_purchase_timestamp) AS hi, count(DISTINCT order_purchase_timestamp::DATE) AS d FROM fact_orders),
r AS (SELECT min(creation_date) AS lo, max(creation_date) AS hi, min(score) AS mn, max(score) AS mx FROM fact_reviews)
SELECT * FROM (VALUES
 ('customer_city_count', (SELECT a FROM c)::VARCHAR), ('customer_state_count', (SELECT b FROM c)::VARCHAR),
 ('customer_rows', (SELECT r FROM c)::VARCHAR), ('customer_city_non_null', (SELECT n FROM c)::VARCHAR),
 ('product_category_count', (SELECT k FROM p)::VARCHAR),
 ('order_min_purchase', strftime((SELECT lo FROM o), '%Y-%m-%d %H:%M:%S')), ('order_max_purchase', strftime((SELECT hi FROM o), '%Y-%m-%d %H:%M:%S')),
 ('order_span_years', (SELECT year(hi) - year(lo) FROM o)::VARCHAR), ('active_sales_days', (SELECT d FROM o)::VARCHAR),
 ('review_min_date', strftime((SELECT lo FROM r), '%Y-%m-%d')), ('review_max_date', strftime((SELECT hi FROM r), '%Y-%m-%d')),
 ('review_span_years', (SELECT year(hi) - year(lo) FROM r)::VARCHAR),
 ('min_score', (SELECT mn FROM r)::VARCHAR), ('max_score', (SELECT mx FROM r)::VARCHAR)) v(metric, value)
