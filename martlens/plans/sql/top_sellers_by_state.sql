WITH s AS (SELECT i.seller_key, sum(i.price) AS revenue, count(DISTINCT o.order_id) AS orders FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
r AS (SELECT d.seller_state, row_number() OVER (PARTITION BY d.seller_state ORDER BY revenue DESC, s.seller_key) AS seller_rank,
             s.seller_key, revenue, orders FROM s JOIN dim_sellers d ON s.seller_key = d.seller_key)
SELECT seller_state, seller_rank::INT AS seller_rank, seller_key, revenue, orders FROM r WHERE seller_rank <= 10
