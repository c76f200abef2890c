SELECT min(order_purchase_timestamp) AS min_date, max(order_purchase_timestamp) AS max_date, year(max(order_purchase_timestamp)) - year(min(order_purchase_timestamp)) AS span_years FROM fact_orders
