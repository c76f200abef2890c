WITH t AS (SELECT o.customer_key, sum(i.price) AS ltv, count(DISTINCT o.order_id) AS order_count,
          min(o.order_purchase_timestamp) AS first_ts, max(o.order_purchase_timestamp) AS last_ts
   FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
   WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1),
s AS (SELECT customer_key, ltv, ntile(5) OVER (ORDER BY ltv DESC, customer_key) AS seg FROM t),
a AS (SELECT seg, count(*) AS n, sum(ltv) AS revenue FROM s GROUP BY 1),
c AS (SELECT seg, n, revenue, (revenue * 100)::HUGEINT AS num, (sum(revenue) OVER () * 100)::HUGEINT AS den FROM a)
SELECT seg::INT AS customer_segment, n AS customer_count_in_that_segment, revenue AS revenue_per_segment, (((20000 * (num) + (den)) // (2 * (den))) / 100.0) AS pct_revenue FROM c
