WITH a AS (SELECT p.product_category, count(DISTINCT o.order_id) AS order_count, sum(i.price) AS rev
           FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_products p ON i.product_key = p.product_key JOIN fact_reviews rv ON o.order_id = rv.order_id
           WHERE o.order_status = 'delivered' AND o.customer_key IS NOT NULL GROUP BY 1),

r AS (SELECT *, sum(rev) OVER (ORDER BY rev DESC, product_category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(rev) OVER () AS tot FROM a)

SELECT product_category, order_count, rev AS revenue_by_product,
  (((20000 * ((rev * 100)::HUGEINT) + ((tot * 100)::HUGEINT)) // (2 * ((tot * 100)::HUGEINT))) / 100.0) AS pct_revenue_product,
  (((20000 * ((run * 100)::HUGEINT) + ((tot * 100)::HUGEINT)) // (2 * ((tot * 100)::HUGEINT))) / 100.0) AS cumulative_pct
FROM r
